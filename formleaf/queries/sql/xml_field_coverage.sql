SELECT source_table, field, count(*) AS field_count, count(DISTINCT doc_id) AS document_count
FROM xml_attribute
GROUP BY ALL
