WITH leaves AS (SELECT *, doc_id AS incident_id FROM $current_leaves),
reports AS (
    SELECT source_table, incident_id,
           max(value) FILTER (owner_tag = 'CompoundRecord' AND field = 'IncidentDate') AS written,
           max(value) FILTER (owner_tag = 'CompoundRecord' AND field = 'IncidentForce') AS force,
           min(node_seq) FILTER (owner_field = 'Location') AS node_seq,
           bool_or(value = 'Yes') FILTER (
               owner_field = 'VAQuestions' AND field = 'MoreVulnerable' AND value IN ('Yes', 'No'))
               AS vulnerable
    FROM leaves GROUP BY ALL HAVING written IS NOT NULL),
places AS (
    SELECT source_table, incident_id, node_seq, max(value) FILTER (field = 'Postcode') AS postcode,
           max(value) FILTER (field = 'Town') AS town
    FROM leaves GROUP BY ALL),
people AS (
    SELECT source_table, incident_id, count(*) AS named, count(*) FILTER (role = 'Subject') AS subjects
    FROM $current_person GROUP BY ALL)
SELECT source_table, incident_id, day AS incident_date, force, postcode, town,
       coalesce(named, 0) AS person_count, coalesce(subjects, 0) AS subject_count, vulnerable
FROM reports
LEFT JOIN $real_days USING (written)
LEFT JOIN places USING (source_table, incident_id, node_seq)
LEFT JOIN people USING (source_table, incident_id)
