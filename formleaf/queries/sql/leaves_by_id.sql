-- Each record with every leaf that carries its id, in any document, source or run.
SELECT r.record_id, r.doc_id AS incident_id, r.source_table, r.tag, r.field AS anchor, r.ingest_ts,
       a.field, a.value
FROM xml_record AS r
JOIN (SELECT DISTINCT record_id, field, value FROM xml_attribute) AS a USING (record_id)
