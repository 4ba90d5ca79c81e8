WITH risks AS (
    SELECT source_table, doc_id AS incident_id, list(field) AS affirmed
    FROM $current_leaves WHERE owner_field = 'VAQuestions' AND value = 'Yes' GROUP BY ALL)
SELECT source_table,
       CASE WHEN day <= incident_date
            THEN (strftime(incident_date, '%Y%m%d')::INT - strftime(day, '%Y%m%d')::INT) // 100000 * 10
       END AS age_band,
       count(*) AS subject_count,
       count(*) FILTER (list_contains(affirmed, 'SelfHarm')) AS self_harm_count,
       count(*) FILTER (list_contains(affirmed, 'SociallyIsolated')) AS isolated_count,
       count(*) FILTER (list_contains(affirmed, 'MoreVulnerable')) AS vulnerable_count
FROM $current_person
JOIN $incident_fact USING (source_table, incident_id)
LEFT JOIN risks USING (source_table, incident_id)
LEFT JOIN $real_days ON written = date_of_birth
WHERE role = 'Subject'
GROUP BY ALL
