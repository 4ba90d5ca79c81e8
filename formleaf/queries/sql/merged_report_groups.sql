WITH RECURSIVE listed AS (
    SELECT source_table, doc_id AS one, value AS other
    FROM $current_leaves WHERE owner_field = 'mergedReportIDs' AND value NOT IN ('', doc_id)),
links AS (SELECT source_table, unnest([one, other]) AS one, unnest([other, one]) AS other FROM listed),
reached AS (
    SELECT source_table, one AS report_id, one AS origin FROM links
    UNION
    SELECT links.source_table, other, origin
    FROM reached JOIN links ON links.source_table = reached.source_table AND one = report_id
    WHERE origin < other),
labelled AS (SELECT source_table, report_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY source_table, group_id) AS group_size,
       EXISTS (SELECT * FROM xml_record AS r
               WHERE r.source_table = labelled.source_table AND r.doc_id = report_id) AS is_loaded
FROM labelled
