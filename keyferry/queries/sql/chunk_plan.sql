SELECT table_name, chunk_id, chunk_id * 10000 AS start_id, start_id + 10000 AS end_id,
       count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       coalesce(chunk_id - 1 - lag(chunk_id) OVER (PARTITION BY table_name ORDER BY chunk_id), 0) AS empty_before
FROM source_rows
GROUP BY 1, 2
