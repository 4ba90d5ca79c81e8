WITH RECURSIVE nodes AS (
    SELECT doc_key, node_seq, parent_node_seq, count(DISTINCT leaf_seq) AS owned,
           count(DISTINCT leaf_seq) FILTER (value <> '') AS filled
    FROM xml_record LEFT JOIN xml_attribute USING (doc_key, node_seq) GROUP BY ALL),
climbed AS (
    SELECT doc_key, node_seq, parent_node_seq, [node_seq] AS visited, owned, filled FROM nodes
    UNION ALL
    SELECT n.doc_key, n.node_seq, n.parent_node_seq, list_append(visited, n.node_seq), c.owned, c.filled
    FROM climbed AS c JOIN nodes AS n ON n.doc_key = c.doc_key AND n.node_seq = c.parent_node_seq
    WHERE NOT list_contains(visited, n.node_seq))
SELECT doc_key, node_seq, count(*) - 1 AS descendant_count, (max(len(visited)) - 1)::INT AS height,
       max(owned) FILTER (len(visited) = 1) AS own_leaves, sum(owned)::BIGINT AS subtree_leaves,
       sum(filled)::BIGINT AS filled_leaves
FROM climbed
GROUP BY ALL
