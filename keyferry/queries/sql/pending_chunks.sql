SELECT table_name, chunk_id, chunk_id * 10000 AS start_id, (chunk_id + 1) * 10000 AS end_id, row_count,
       count(started_at) AS attempts, max(started_at) AS last_started_at
FROM (SELECT table_name, chunk_id, count(*) AS row_count FROM uncopied_rows GROUP BY ALL)
LEFT JOIN attempts USING (table_name, chunk_id)
GROUP BY ALL
