SELECT coalesce(table_name, 'TOTAL') AS table_name,
       count(DISTINCT (table_name, chunk_id)) FILTER (status = 'done') AS finished_chunks,
       count(*) FILTER (status = 'failed') AS failed_attempts,
       coalesce(sum(rows_written) FILTER (status = 'done'), 0)::BIGINT AS records,
       coalesce((epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6, 0) AS seconds,
       if(seconds > 0, records / seconds, 0) AS rows_per_second
FROM migrated_tables LEFT JOIN attempts USING (table_name)
GROUP BY ROLLUP (table_name)
