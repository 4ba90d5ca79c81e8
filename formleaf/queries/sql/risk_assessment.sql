SELECT incident_id,
       max(value) FILTER (field = 'SelfHarm') AS self_harm,
       max(value) FILTER (field = 'SociallyIsolated') AS socially_isolated,
       max(value) FILTER (field = 'TypeOfHarm') AS harm_type,
       max(value) FILTER (field = 'MoreVulnerable') AS vulnerability_flag,
       source_table
FROM $leaves_by_id
WHERE anchor = 'VAQuestions'
GROUP BY record_id, incident_id, source_table
