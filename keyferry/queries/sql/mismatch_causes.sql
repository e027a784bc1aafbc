WITH timed AS (
    SELECT table_name, id, coalesce(offset_no < committed_offset, false) AS consumed,
           msg_ts < TIMESTAMPTZ '2025-03-03 10:00:00+00' AS early
    FROM changes LEFT JOIN positions USING (topic, partition_no)
)
SELECT table_name, id, kind,
       CASE WHEN (table_name, id) IN (SELECT table_name, id FROM timed WHERE early AND NOT consumed)
                THEN 'consumer_behind'
            WHEN (table_name, id) IN (SELECT table_name, id FROM timed WHERE consumed AND NOT early)
                THEN 'target_ahead'
            WHEN (table_name, id) IN (SELECT table_name, id FROM uncopied_rows) THEN 'unfinished_chunk'
            ELSE 'unexplained' END AS cause
FROM pairs
WHERE kind != 'same'
