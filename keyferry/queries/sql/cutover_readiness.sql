WITH obstacles(table_name, obstacle) AS (
    SELECT table_name, 'chunk' FROM uncopied_rows GROUP BY table_name, chunk_id
    UNION ALL SELECT table_name, 'row' FROM pairs WHERE kind != 'same'
    UNION ALL SELECT table_name, 'message' FROM messages LEFT JOIN positions USING (topic, partition_no)
              WHERE subscribed AND coalesce(offset_no >= committed_offset, true)
)
SELECT coalesce(table_name, 'TOTAL') AS table_name,
       count(*) FILTER (obstacle = 'chunk') AS pending_chunks,
       count(*) FILTER (obstacle = 'message') AS unconsumed,
       count(*) FILTER (obstacle = 'row') AS mismatched,
       pending_chunks = 0 AS copied, unconsumed = 0 AS drained, mismatched = 0 AS validated,
       count(obstacle) = 0 AS ready
FROM migrated_tables LEFT JOIN obstacles USING (table_name)
GROUP BY ROLLUP (table_name)
