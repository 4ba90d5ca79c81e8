WITH own AS (
    SELECT source_table, incident_id, node_seq,
           unnest(['ConnectPersonGroupRef', 'Forename', 'Surname', 'DateOfBirth', 'Sex']) AS field,
           person_record_id, unnest([person_id, forename, surname, date_of_birth, sex]) AS own_value
    FROM $current_person),
shown AS (
    SELECT record_id AS person_record_id, field, max(value) AS view_value
    FROM $child_leaves_by_id GROUP BY ALL)
SELECT own.*, view_value
FROM own LEFT JOIN shown USING (person_record_id, field)
WHERE own_value IS DISTINCT FROM view_value
