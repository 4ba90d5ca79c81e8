WITH broken AS (
    SELECT doc_key FROM xml_attribute ANTI JOIN xml_record USING (doc_key, node_seq)
    UNION
    SELECT child.doc_key FROM xml_record AS child
    ANTI JOIN xml_record AS parent
        ON parent.doc_key = child.doc_key AND parent.node_seq = child.parent_node_seq
    WHERE child.parent_node_seq IS NOT NULL
    UNION
    SELECT doc_key FROM xml_record ANTI JOIN xml_attribute USING (run_id)),
stored AS (
    SELECT 'xml_record' AS table_name, run_id, source_table, doc_key, node_seq AS seq FROM xml_record
    UNION ALL
    SELECT 'xml_attribute', run_id, source_table, doc_key, leaf_seq FROM xml_attribute)
SELECT table_name, run_id, source_table, count(*) AS rows_in,
       count(*) - count(DISTINCT (doc_key, seq)) AS repeats_dropped,
       count(DISTINCT (doc_key, seq)) FILTER (doc_key IN (FROM broken)) AS rows_set_aside,
       count(DISTINCT (doc_key, seq)) FILTER (doc_key NOT IN (FROM broken)) AS rows_kept
FROM stored
GROUP BY ALL
