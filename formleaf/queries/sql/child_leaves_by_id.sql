-- Each person with every leaf of every record that names the person's id as its parent.
WITH links AS (SELECT DISTINCT parent_record_id, record_id FROM xml_record),
     below AS (SELECT DISTINCT parent_record_id AS record_id, field, value
               FROM links JOIN xml_attribute USING (record_id))
SELECT record_id, incident_id, source_table, field, value
FROM (SELECT record_id, doc_id AS incident_id, source_table FROM xml_record WHERE field = 'Person')
JOIN below USING (record_id)
