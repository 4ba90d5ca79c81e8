WITH failures AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(processed_utc)))::DATE AS week_start,
           split_part(error_message, ':', 1) AS reason
    FROM xml_parse_error),
marked AS (
    SELECT *, week_start > min(week_start) OVER (PARTITION BY source_table, source_record_key) AS again
    FROM failures)
SELECT source_table, week_start, reason, count(*) AS error_rows, count(DISTINCT run_id) AS run_count,
       count(DISTINCT source_record_key) AS key_count,
       count(DISTINCT source_record_key) FILTER (again) AS returning_keys
FROM marked
GROUP BY ALL
