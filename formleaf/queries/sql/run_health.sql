WITH records AS (
    SELECT run_id, source_table, count(DISTINCT doc_key) AS loads, count(DISTINCT doc_id) AS docs,
           count(*) AS n, count(*) - count(DISTINCT (doc_key, node_seq)) AS surplus
    FROM xml_record GROUP BY ALL),
leaves AS (
    SELECT run_id, source_table, count(*) AS n,
           count(*) - count(DISTINCT (doc_key, leaf_seq)) AS surplus
    FROM xml_attribute GROUP BY ALL),
orphans AS (
    SELECT run_id, source_table, count(DISTINCT (doc_key, leaf_seq)) AS n
    FROM xml_attribute ANTI JOIN xml_record USING (doc_key, node_seq) GROUP BY ALL),
errors AS (SELECT run_id, source_table, count(*) AS n FROM xml_parse_error GROUP BY ALL),
pairs AS (
    SELECT run_id, unnest(['va', 'vc']) AS source_table FROM load_runs
    UNION SELECT run_id, source_table FROM records
    UNION SELECT run_id, source_table FROM leaves
    UNION SELECT run_id, source_table FROM errors)
SELECT run_id, source_table, started_at,
       coalesce(loads, 0) AS load_count,
       coalesce(docs, 0) AS documents_parsed,
       coalesce(records.n, 0) AS record_rows,
       coalesce(leaves.n, 0) AS attribute_rows,
       coalesce(errors.n, 0) AS documents_errored,
       coalesce(records.surplus, 0) + coalesce(leaves.surplus, 0) AS repeated_rows,
       coalesce(orphans.n, 0) AS orphan_leaves,
       CASE WHEN record_rows + attribute_rows + documents_errored = 0 THEN 'idle'
            WHEN record_rows + attribute_rows = 0 THEN 'all_failed'
            WHEN orphan_leaves > 0 OR (record_rows > 0 AND attribute_rows = 0) THEN 'incomplete'
            WHEN repeated_rows > 0 THEN 'doubled'
            ELSE 'ok' END AS status
FROM pairs
LEFT JOIN load_runs USING (run_id)
LEFT JOIN records USING (run_id, source_table)
LEFT JOIN leaves USING (run_id, source_table)
LEFT JOIN orphans USING (run_id, source_table)
LEFT JOIN errors USING (run_id, source_table)
