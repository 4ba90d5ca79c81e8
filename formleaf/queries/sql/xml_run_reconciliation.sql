WITH parsed AS (SELECT run_id, source_table, count(DISTINCT doc_id) AS n FROM xml_record GROUP BY ALL),
     failed AS (SELECT run_id, source_table, count(*) AS n FROM xml_parse_error GROUP BY ALL)
SELECT run_id, source_table, parsed.n AS documents_parsed, coalesce(failed.n, 0) AS documents_errored
FROM parsed LEFT JOIN failed USING (run_id, source_table)
