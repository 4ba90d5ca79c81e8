WITH pooled AS (
    SELECT source_table, doc_id, field, max(value) AS value
    FROM $current_leaves WHERE owner_tag = 'CompoundRecord' GROUP BY ALL),
incidents AS (
    SELECT source_table, doc_id, map_from_entries(list((field, value)) FILTER (field IS NOT NULL)) AS a
    FROM pooled GROUP BY ALL HAVING a['IncidentDate'] IS NOT NULL),
answers AS (
    SELECT source_table, doc_id, node_seq, record_id, anchor_field, field, max(value) AS value
    FROM $anchor_leaves WHERE leaf_depth = (anchor_field = 'Person')::INT GROUP BY ALL),
sections AS (
    SELECT source_table, doc_id, node_seq, record_id, anchor_field,
           map_from_entries(list((field, value)) FILTER (field IS NOT NULL)) AS a
    FROM answers GROUP BY ALL),
lines (report, incident_id, cells) AS (
    SELECT 'va_incident', doc_id, [doc_id, a['IncidentDate'], a['StormURN'], a['IncidentForce'],
                                   a['PrimaryOfficer'], a['EnteredBy']]
    FROM incidents WHERE source_table = 'va'
    UNION ALL
    SELECT 'vc_incident', doc_id, [doc_id, a['IncidentDate'], a['StormURN'], a['IncidentForce']]
    FROM incidents WHERE source_table = 'vc'
    UNION ALL
    SELECT source_table || '_person', doc_id,
           [record_id, doc_id, a['ConnectPersonGroupRef'], a['Forename'], a['Surname'],
            a['DateOfBirth'], a['Sex']]
           || if(source_table = 'va', [a['SelfDefinedEthnicity'], a['Occupation'], a['Nationality']], [])
    FROM sections WHERE anchor_field = 'Person' AND source_table IN ('va', 'vc')
    UNION ALL
    SELECT 'person_role', doc_id, [doc_id, a['ConnectPersonGroupRef'], a['Involvement'], source_table]
    FROM sections WHERE anchor_field = 'Person'
    UNION ALL
    SELECT 'incident_location', doc_id, [record_id, doc_id, a['Postcode'], a['PremisesNumber'],
                                         a['AddressLine1'], a['Town'], a['DwellingType'], source_table]
    FROM sections WHERE anchor_field = 'Location'
    UNION ALL
    SELECT 'risk_assessment', doc_id, [doc_id, a['SelfHarm'], a['SociallyIsolated'], a['TypeOfHarm'],
                                       a['MoreVulnerable'], source_table]
    FROM sections WHERE anchor_field = 'VAQuestions')
SELECT report, incident_id,
       array_to_string(list_transform(cells, lambda cell: coalesce(cell, '<null>')), '|') AS row_text
FROM lines
