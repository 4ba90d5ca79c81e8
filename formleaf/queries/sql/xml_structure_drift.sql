WITH paths AS (
    SELECT source_table, doc_id, path FROM xml_record
    UNION SELECT source_table, doc_id, path FROM xml_attribute),
steps AS (
    SELECT path, unnest(string_split(path, '/')) AS child_tag,
           generate_subscripts(string_split(path, '/'), 1) AS place
    FROM (SELECT DISTINCT path FROM paths)),
marked AS (
    SELECT *, child_tag IN (SELECT child_tag FROM structure_baseline WHERE child_open) AS is_open
    FROM steps),
pairs AS (
    SELECT path, lag(child_tag) OVER along AS parent_tag, child_tag
    FROM marked
    WINDOW along AS (PARTITION BY path ORDER BY place)
    QUALIFY place > 1 AND count(*) FILTER (is_open) OVER along = is_open::INT)
SELECT source_table, parent_tag, child_tag, count(DISTINCT doc_id) AS document_count
FROM paths JOIN pairs USING (path) ANTI JOIN structure_baseline USING (parent_tag, child_tag)
GROUP BY ALL
