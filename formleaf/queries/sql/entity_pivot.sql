WITH leaves AS (SELECT * FROM $anchor_leaves),
kept AS (
    SELECT DISTINCT anchor_field, source_table, doc_id, node_seq
    FROM leaves SEMI JOIN field_map USING (anchor_field, leaf_depth))
SELECT anchor_field, source_table, doc_id, node_seq, column_name, max(value) AS value
FROM kept
JOIN field_map USING (anchor_field)
LEFT JOIN leaves USING (anchor_field, source_table, doc_id, node_seq, leaf_depth, field)
GROUP BY ALL
