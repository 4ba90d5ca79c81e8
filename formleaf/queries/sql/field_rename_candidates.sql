WITH lives AS (
    SELECT source_table, field, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen,
           list(DISTINCT value) FILTER (value <> '') AS answers, list(DISTINCT doc_key) AS loads
    FROM xml_attribute WHERE field IS NOT NULL GROUP BY ALL)
SELECT source_table, a.field AS old_field, b.field AS new_field,
       len(list_intersect(a.answers, b.answers)) AS shared_values,
       shared_values / (len(a.answers) + len(b.answers) - shared_values) AS overlap,
       a.last_seen AS old_last_seen, b.first_seen AS new_first_seen
FROM lives AS a JOIN lives AS b USING (source_table)
WHERE b.first_seen > a.first_seen AND b.last_seen > a.last_seen
  AND shared_values > 0 AND NOT list_has_any(a.loads, b.loads)
