SELECT record_id AS person_record_id, incident_id,
       max(value) FILTER (field = 'ConnectPersonGroupRef') AS person_id,
       max(value) FILTER (field = 'Forename') AS forename,
       max(value) FILTER (field = 'Surname') AS surname,
       max(value) FILTER (field = 'DateOfBirth') AS date_of_birth,
       max(value) FILTER (field = 'Sex') AS sex
FROM $child_leaves_by_id
WHERE source_table = 'vc'
GROUP BY ALL
