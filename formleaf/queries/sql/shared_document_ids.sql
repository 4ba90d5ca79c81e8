WITH newest_per_key AS (
    SELECT * FROM xml_record
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_table, doc_id, source_record_key
        ORDER BY ingest_ts DESC, doc_key DESC, content_hash DESC))
SELECT source_table, doc_id, source_record_key, doc_key, ingest_ts,
       first_value(source_record_key) OVER document AS shown_key,
       count(*) OVER (PARTITION BY source_table, doc_id) AS key_count
FROM newest_per_key
WINDOW document AS (
    PARTITION BY source_table, doc_id ORDER BY ingest_ts DESC, doc_key DESC, content_hash DESC)
QUALIFY content_hash <> first_value(content_hash) OVER document
