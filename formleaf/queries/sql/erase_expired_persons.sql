WITH RECURSIVE nodes AS (SELECT DISTINCT doc_key, node_seq, parent_node_seq, field FROM xml_record),
expired AS (
    SELECT doc_key, node_seq FROM xml_attribute
    WHERE field = 'ConnectPersonGroupRef' AND trim(value, ' ') != ''
    QUALIFY max(ingest_ts) OVER (PARTITION BY trim(value, ' ')) < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
climbed AS (
    SELECT nodes.* FROM nodes SEMI JOIN expired USING (doc_key, node_seq)
    UNION
    SELECT n.* FROM climbed AS c JOIN nodes AS n ON n.doc_key = c.doc_key AND n.node_seq = c.parent_node_seq
    WHERE c.field IS DISTINCT FROM 'Person'),
sections AS (
    SELECT doc_key, node_seq FROM climbed WHERE field = 'Person'
    UNION
    SELECT n.doc_key, n.node_seq
    FROM sections AS s JOIN nodes AS n ON n.doc_key = s.doc_key AND n.parent_node_seq = s.node_seq),
stored AS (
    SELECT doc_key, true AS is_record, s.node_seq IS NOT NULL AS erased
    FROM xml_record LEFT JOIN sections AS s USING (doc_key, node_seq)
    UNION ALL
    SELECT doc_key, false, s.node_seq IS NOT NULL
    FROM xml_attribute LEFT JOIN (FROM sections UNION FROM expired) AS s USING (doc_key, node_seq))
SELECT doc_key,
       count(*) FILTER (is_record AND erased) AS records_erased,
       count(*) FILTER (NOT is_record AND erased) AS leaves_erased,
       count(*) FILTER (is_record AND NOT erased) AS records_kept,
       count(*) FILTER (NOT is_record AND NOT erased) AS leaves_kept
FROM stored
GROUP BY doc_key
