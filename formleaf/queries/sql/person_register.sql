SELECT person_id,
       first(forename ORDER BY ingest_ts DESC, forename DESC) FILTER (forename <> '') AS forename,
       first(surname ORDER BY ingest_ts DESC, surname DESC) FILTER (surname <> '') AS surname,
       first(date_of_birth ORDER BY ingest_ts DESC, date_of_birth DESC) FILTER (date_of_birth <> '')
           AS date_of_birth,
       first(sex ORDER BY ingest_ts DESC, sex DESC) FILTER (sex <> '') AS sex,
       count(*) AS mention_count,
       count(DISTINCT incident_id) FILTER (source_table = 'va') AS va_incidents,
       count(DISTINCT incident_id) FILTER (source_table = 'vc') AS vc_incidents,
       count(DISTINCT p.surname) FILTER (p.surname <> '') AS surname_variants,
       min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM $current_person AS p
WHERE person_id <> ''
GROUP BY person_id
