-- The records of each document's newest load, each once.
SELECT DISTINCT *
FROM xml_record
QUALIFY doc_key = first_value(doc_key) OVER (
    PARTITION BY source_table, doc_id ORDER BY ingest_ts DESC, doc_key DESC)
