SELECT record_id, count(*) AS record_count, count(DISTINCT (source_table, doc_id)) AS document_count,
       count(DISTINCT source_table) AS source_count, count(DISTINCT [field]) AS field_count,
       CASE WHEN source_count > 1 THEN 'across_sources'
            WHEN document_count > 1 THEN 'across_documents'
            ELSE 'within_document' END AS scope
FROM $current_records
GROUP BY record_id
HAVING record_count > 1
