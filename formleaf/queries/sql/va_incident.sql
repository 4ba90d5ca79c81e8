SELECT incident_id,
       max(value) FILTER (field = 'IncidentDate') AS incident_date,
       max(value) FILTER (field = 'StormURN') AS storm_urn,
       max(value) FILTER (field = 'IncidentForce') AS force,
       max(value) FILTER (field = 'PrimaryOfficer') AS primary_officer_flag,
       max(value) FILTER (field = 'EnteredBy') AS entered_by,
       max(ingest_ts) AS ingest_ts
FROM $leaves_by_id
WHERE tag = 'CompoundRecord' AND source_table = 'va'
GROUP BY ALL
HAVING incident_date IS NOT NULL
