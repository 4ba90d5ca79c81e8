SELECT run_id, source_table,
       count(*) FILTER (kind = 'root') AS parsed_rows,
       count(*) FILTER (kind = 'error') AS errored_rows,
       count(*) FILTER (kind IN ('root', 'record')) AS record_rows,
       count(*) FILTER (kind = 'leaf') AS attribute_rows,
       coalesce(sum(('0x' || left(md5(doc_key), 8))::BIGINT) % ((1::BIGINT << 61) - 1), 0)::BIGINT
           AS digest
FROM (SELECT run_id, source_table, doc_key, if(parent_record_id IS NULL, 'root', 'record') AS kind
      FROM xml_record
      UNION ALL
      SELECT run_id, source_table, doc_key, 'leaf' FROM xml_attribute
      UNION ALL
      SELECT run_id, source_table, NULL, 'error' FROM xml_parse_error)
GROUP BY ALL
