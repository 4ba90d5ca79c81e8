WITH loads AS (SELECT DISTINCT source_table, doc_id, ingest_ts, doc_key, content_hash FROM xml_record),
marked AS (
    SELECT *, content_hash IS DISTINCT FROM lag(content_hash) OVER (
        PARTITION BY source_table, doc_id ORDER BY ingest_ts, doc_key, content_hash) AS starts
    FROM loads),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (
        PARTITION BY source_table, doc_id ORDER BY ingest_ts, doc_key, content_hash) AS version_no
    FROM marked),
versions AS (
    SELECT source_table, doc_id, version_no, content_hash, min(ingest_ts) AS valid_from,
           count(*) AS load_count
    FROM numbered GROUP BY ALL)
SELECT source_table, doc_id, version_no, content_hash, valid_from,
       lead(valid_from) OVER (PARTITION BY source_table, doc_id ORDER BY version_no) AS valid_to,
       load_count, valid_to IS NULL AS is_current
FROM versions
