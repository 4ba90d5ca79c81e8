SELECT * FROM (
SELECT anchor_field, source_table, doc_id, node_seq, column_name, value,
       CASE WHEN coalesce(value, '') = '' THEN if(is_required, 'missing', NULL)
            WHEN value_type = 'date' AND day IS NULL THEN 'bad_date'
            WHEN value_type = 'integer' AND NOT regexp_full_match(value, '-?[0-9]+') THEN 'bad_integer'
            WHEN value_type = 'pick' AND NOT EXISTS (
                SELECT * FROM pick_lists AS p WHERE p.field = field_map.field AND p.label = value)
                THEN 'not_in_list' END AS rule
FROM $entity_pivot
JOIN field_map USING (anchor_field, column_name)
LEFT JOIN $real_days ON written = value)
WHERE rule IS NOT NULL
