SELECT source_table, doc_id, record_id, path, field, value, kind, ingest_ts
FROM xml_attribute
ORDER BY ingest_ts DESC, source_table, doc_id, record_id, path, field NULLS FIRST, value,
         kind NULLS FIRST
LIMIT 1000
