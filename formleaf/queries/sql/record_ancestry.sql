WITH RECURSIVE nodes AS (SELECT DISTINCT doc_key, node_seq, parent_node_seq, field, tag FROM xml_record),
descended AS (
    SELECT doc_key, node_seq, 0 AS depth, coalesce(field, tag) AS field_path,
           if(field = 'Person', node_seq, NULL) AS person_node_seq
    FROM nodes WHERE parent_node_seq IS NULL
    UNION ALL
    SELECT n.doc_key, n.node_seq, depth + 1, field_path || '/' || coalesce(field, tag),
           if(field = 'Person', n.node_seq, person_node_seq)
    FROM descended AS d JOIN nodes AS n ON n.doc_key = d.doc_key AND n.parent_node_seq = d.node_seq)
SELECT doc_key, node_seq, depth IS NOT NULL AS rooted, depth, field_path, person_node_seq
FROM nodes LEFT JOIN descended USING (doc_key, node_seq)
