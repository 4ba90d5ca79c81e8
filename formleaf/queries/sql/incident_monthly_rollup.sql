SELECT (3 - grouping(source_table) - grouping(force) - grouping(month))::INT AS level,
       source_table, force, month, count(*) AS incident_count,
       sum(person_count)::BIGINT AS person_count, count(*) FILTER (vulnerable) AS vulnerable_count,
       avg(vulnerable::INT) AS vulnerable_share
FROM (SELECT *, date_trunc('month', incident_date)::DATE AS month FROM $incident_fact)
GROUP BY ROLLUP (source_table, force, month)
HAVING incident_count > 0
