SELECT source_table, field,
       (row_number() OVER (PARTITION BY source_table, field
                           ORDER BY md5(doc_key || '|' || leaf_seq), doc_key, leaf_seq))::INT AS sample_no,
       doc_key, leaf_seq, doc_id, path, value, kind
FROM (SELECT DISTINCT * FROM xml_attribute)
QUALIFY sample_no <= 20
