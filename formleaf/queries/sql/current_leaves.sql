-- The leaves that current records own, each once, with their owner.
SELECT DISTINCT r.source_table, r.doc_id, r.doc_key, r.node_seq, r.parent_node_seq,
       r.tag AS owner_tag, r.field AS owner_field, a.leaf_seq, a.field, a.value
FROM $current_records AS r
JOIN xml_attribute AS a USING (doc_key, node_seq)
