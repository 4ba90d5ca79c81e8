WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(ingest_ts)))::DATE AS month
    FROM xml_attribute),
months AS (SELECT source_table, month, count(DISTINCT doc_id) AS total FROM dated GROUP BY ALL),
used AS (SELECT source_table, field, month, count(DISTINCT doc_id) AS n FROM dated GROUP BY ALL),
debuts AS (SELECT source_table, field, min(month) AS debut FROM used WHERE field IS NOT NULL GROUP BY ALL)
SELECT source_table, field, month, coalesce(n, 0) AS document_count, document_count / total AS share,
       CASE WHEN month = debut THEN 'new'
            WHEN n IS NULL THEN 'missing'
            WHEN lag(n) OVER (PARTITION BY source_table, field ORDER BY month) IS NULL THEN 'back'
            ELSE 'present' END AS state
FROM debuts JOIN months USING (source_table) LEFT JOIN used USING (source_table, field, month)
WHERE month >= debut
