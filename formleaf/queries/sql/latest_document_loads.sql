WITH totals AS (
    SELECT source_table, doc_id, count(DISTINCT doc_key) AS load_count,
           count(DISTINCT content_hash) AS content_count, min(ingest_ts) AS first_ingest_ts
    FROM xml_record GROUP BY ALL),
newest AS (
    SELECT * FROM xml_record
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_table, doc_id ORDER BY ingest_ts DESC, doc_key DESC, node_seq))
SELECT source_table, doc_id, doc_key, run_id, source_record_key, content_hash, ingest_ts,
       load_count, content_count, first_ingest_ts,
       (SELECT count(DISTINCT leaf_seq) FROM xml_attribute AS a WHERE a.doc_key = newest.doc_key)
           AS leaf_count
FROM newest JOIN totals USING (source_table, doc_id)
