SELECT incident_id,
       max(value) FILTER (field = 'ConnectPersonGroupRef') AS person_id,
       max(value) FILTER (field = 'Involvement') AS role,
       source_table
FROM $child_leaves_by_id
GROUP BY record_id, incident_id, source_table
