WITH leaves AS (
    SELECT *, count(*) OVER (PARTITION BY source_table, field, value) AS uses
    FROM (SELECT DISTINCT * FROM xml_attribute) LEFT JOIN $real_days ON written = value)
SELECT source_table, field, count(*) AS leaf_count, count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT value) AS distinct_values, max(length(value)) AS max_length,
       count(*) FILTER (regexp_full_match(value, '-?[0-9]+')) AS integer_count,
       count(*) FILTER (regexp_full_match(value, '-?[0-9]+[.][0-9]+')) AS decimal_count,
       count(day) AS date_count,
       count(*) FILTER (value IN ('true', 'false')) AS boolean_count,
       first(value ORDER BY uses DESC, value) FILTER (value <> '') AS top_value,
       coalesce(max(uses) FILTER (value <> ''), 0) AS top_count
FROM leaves
GROUP BY ALL
