WITH loads AS (
    SELECT source_table, doc_id, doc_key, max(ingest_ts) AS loaded
    FROM xml_record WHERE doc_key IN (SELECT doc_key FROM xml_attribute) GROUP BY ALL),
pairs AS (
    SELECT source_table, doc_id, doc_key, lag(doc_key) OVER (
        PARTITION BY source_table, doc_id ORDER BY loaded, doc_key) AS previous_doc_key
    FROM loads QUALIFY previous_doc_key IS NOT NULL),
bags AS (
    SELECT doc_key AS bag, field, value, count(DISTINCT leaf_seq) AS n
    FROM xml_attribute WHERE field IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT source_table, doc_id, doc_key, previous_doc_key, field, value,
           coalesce(later.n, 0) AS has, coalesce(earlier.n, 0) AS had
    FROM (SELECT * FROM pairs JOIN bags ON bag = doc_key) AS later
    FULL JOIN (SELECT * FROM pairs JOIN bags ON bag = previous_doc_key) AS earlier
        USING (source_table, doc_id, doc_key, previous_doc_key, field, value))
SELECT source_table, doc_id, doc_key, field, previous_doc_key,
       CASE WHEN sum(had) = 0 THEN 'added' WHEN sum(has) = 0 THEN 'removed' ELSE 'changed' END
           AS change,
       sum(greatest(has - had, 0))::BIGINT AS values_added,
       sum(greatest(had - has, 0))::BIGINT AS values_removed,
       max(value) FILTER (has > had) AS new_value,
       max(value) FILTER (had > has) AS old_value
FROM compared
GROUP BY ALL
HAVING bool_or(has <> had)
