SELECT DISTINCT table_name, finished_at,
       (sum(coalesce(rows_written, 0)) OVER so_far)::BIGINT AS records_processed,
       (max(chunk_id) OVER so_far + 1) * 10000 AS highest_end_id,
       if(source_rows = 0, 100, 100 * records_processed / source_rows) AS percent,
       if(finished_at > began, records_processed / ((epoch_us(finished_at) - epoch_us(began)) / 1e6), 0)
           AS rows_per_second
FROM (SELECT *, min(started_at) OVER (PARTITION BY table_name) AS began FROM attempts)
JOIN table_sizes USING (table_name)
WHERE status = 'done' AND finished_at IS NOT NULL
WINDOW so_far AS (PARTITION BY table_name ORDER BY finished_at)
