-- Each current record with its own leaves (depth 0) and those of its direct children (depth 1).
WITH owned AS (
    SELECT DISTINCT doc_key, node_seq, parent_node_seq, leaf_seq, a.field, value
    FROM xml_record JOIN xml_attribute AS a USING (doc_key, node_seq)),
offered AS (
    SELECT doc_key, node_seq, 0 AS leaf_depth, leaf_seq, field, value FROM owned
    UNION ALL SELECT doc_key, parent_node_seq, 1, leaf_seq, field, value FROM owned)
SELECT r.field AS anchor_field, source_table, doc_id, node_seq, record_id, ingest_ts,
       leaf_depth, leaf_seq, offered.field, value
FROM $current_records AS r JOIN offered USING (doc_key, node_seq)
