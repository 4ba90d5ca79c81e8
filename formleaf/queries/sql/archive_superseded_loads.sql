WITH staying AS (
    SELECT doc_key FROM xml_record WHERE ingest_ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
    UNION
    SELECT doc_key FROM xml_record WHERE ingest_ts < TIMESTAMPTZ '2024-06-01 00:00:00+00'
    QUALIFY rank() OVER (
        PARTITION BY source_table, doc_id, source_record_key
        ORDER BY ingest_ts DESC, doc_key DESC) = 1),
stored AS (
    SELECT doc_key, 1 AS is_record, 0 AS chars FROM xml_record
    UNION ALL
    SELECT doc_key, 0, length(value) FROM xml_attribute)
SELECT doc_key, if(sum(is_record) = 0 OR doc_key IN (FROM staying), 'live', 'archive') AS place,
       sum(is_record)::BIGINT AS record_rows, sum(1 - is_record)::BIGINT AS attribute_rows,
       sum(chars)::BIGINT AS value_chars
FROM stored
GROUP BY doc_key
