SELECT source_table, doc_id, node_seq, column_name, count(*) AS leaf_count,
       count(DISTINCT value) AS distinct_values, max(value) AS shown_value,
       first(value ORDER BY leaf_seq) AS first_value
FROM $anchor_leaves JOIN field_map USING (anchor_field, leaf_depth, field)
GROUP BY ALL
HAVING distinct_values > 1
