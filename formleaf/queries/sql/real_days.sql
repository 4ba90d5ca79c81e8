-- The stored values that are a real day written exactly yyyy-MM-dd.
SELECT DISTINCT value AS written, try_cast(value AS DATE) AS day
FROM xml_attribute
WHERE regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND value >= '0001' AND day IS NOT NULL
