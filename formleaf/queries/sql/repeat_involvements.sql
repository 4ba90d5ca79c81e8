WITH involvements AS (
    SELECT person_id, source_table, incident_id, incident_date,
           count(*) FILTER (role = 'Subject') > 0 AS as_subject
    FROM $current_person JOIN $incident_fact USING (source_table, incident_id)
    WHERE person_id <> '' AND incident_date IS NOT NULL
    GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER timeline AS incident_no,
           (incident_date - lag(incident_date) OVER timeline)::INT AS days_since_previous
    FROM involvements
    WINDOW timeline AS (PARTITION BY person_id ORDER BY incident_date, source_table, incident_id))
SELECT *, (SELECT count(*) FROM numbered AS earlier
           WHERE earlier.person_id = numbered.person_id AND earlier.incident_no < numbered.incident_no
             AND numbered.incident_date - earlier.incident_date <= 90) AS prior_90_days
FROM numbered
