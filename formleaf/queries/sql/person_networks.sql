WITH RECURSIVE mentions AS (
    SELECT DISTINCT person_id, source_table, incident_id FROM $current_person WHERE person_id <> ''),
links AS (
    SELECT DISTINCT a.person_id, b.person_id AS other
    FROM mentions AS a JOIN mentions AS b USING (source_table, incident_id)),
reached AS (
    SELECT person_id, person_id AS origin FROM mentions
    UNION
    SELECT other, origin FROM reached JOIN links USING (person_id) WHERE origin < other),
labelled AS (SELECT person_id, min(origin) AS network_id FROM reached GROUP BY ALL),
networks AS (
    SELECT network_id, count(DISTINCT person_id) AS network_size,
           count(DISTINCT (source_table, incident_id)) AS network_incidents
    FROM labelled JOIN mentions USING (person_id) GROUP BY ALL),
contacts AS (SELECT person_id, count(*) - 1 AS direct_contacts FROM links GROUP BY ALL)
SELECT * FROM labelled JOIN networks USING (network_id) JOIN contacts USING (person_id)
