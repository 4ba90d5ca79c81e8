WITH places AS (
    SELECT source_table, doc_id AS incident_id, node_seq,
           list_transform(
               [max(value) FILTER (field = 'Postcode'), max(value) FILTER (field = 'PremisesNumber')],
               lambda part: translate(replace(coalesce(part, ''), ' ', ''),
                                      'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS address
    FROM $current_leaves WHERE owner_field = 'Location' GROUP BY source_table, doc_id, node_seq)
SELECT address[1] AS postcode, address[2] AS premises_no,
       count(DISTINCT (source_table, incident_id)) AS incident_count,
       count(DISTINCT source_table) AS source_count,
       count(DISTINCT nullif(person_id, '')) AS person_count,
       min(incident_date) AS first_date, max(incident_date) AS last_date
FROM places
LEFT JOIN $current_person USING (source_table, incident_id)
LEFT JOIN $incident_fact USING (source_table, incident_id)
WHERE address[1] <> ''
GROUP BY address
HAVING incident_count > 1
