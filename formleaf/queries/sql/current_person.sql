SELECT source_table, doc_id AS incident_id, node_seq, record_id AS person_record_id,
       max(value) FILTER (field = 'ConnectPersonGroupRef') AS person_id,
       max(value) FILTER (field = 'Forename') AS forename,
       max(value) FILTER (field = 'Surname') AS surname,
       max(value) FILTER (field = 'DateOfBirth') AS date_of_birth,
       max(value) FILTER (field = 'Sex') AS sex,
       max(value) FILTER (field = 'Involvement') AS role,
       ingest_ts
FROM $anchor_leaves
WHERE anchor_field = 'Person' AND leaf_depth = 1
GROUP BY ALL
