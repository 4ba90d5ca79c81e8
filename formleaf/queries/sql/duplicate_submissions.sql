WITH repeated AS (
    SELECT content_hash, count(DISTINCT doc_key) AS load_count, count(DISTINCT run_id) AS run_count,
           count(DISTINCT [source_table, source_record_key]) AS key_count,
           if(key_count > 1, 'copied', 'reloaded') AS cause,
           first(doc_key ORDER BY ingest_ts, doc_key) AS first_doc_key,
           min(ingest_ts) AS first_ingest_ts
    FROM xml_record GROUP BY content_hash HAVING load_count > 1),
leaves AS (
    SELECT DISTINCT content_hash, doc_key, leaf_seq
    FROM (SELECT DISTINCT content_hash, doc_key FROM xml_record) JOIN xml_attribute USING (doc_key))
SELECT *, (SELECT count(*) FROM leaves
           WHERE leaves.content_hash = repeated.content_hash AND doc_key <> first_doc_key)
           AS surplus_leaves
FROM repeated
