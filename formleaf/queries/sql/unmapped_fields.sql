WITH parents AS (
    SELECT DISTINCT doc_key, node_seq AS parent_node_seq, field AS parent_field FROM xml_record)
SELECT source_table, owner_field, field, count(*) AS leaf_count,
       count(*) FILTER (value <> '') AS filled_count, count(DISTINCT doc_id) AS document_count
FROM $current_leaves AS leaf LEFT JOIN parents USING (doc_key, parent_node_seq)
WHERE NOT EXISTS (
    SELECT * FROM field_map AS m
    WHERE m.field = leaf.field
      AND anchor_field = CASE leaf_depth WHEN 0 THEN owner_field WHEN 1 THEN parent_field END)
GROUP BY ALL
