SELECT topic, partition_no, high_offset, committed_offset, high_offset - committed_offset AS lag,
       coalesce(sum(high_offset - committed_offset) OVER (), 0)::BIGINT AS total_lag
FROM (SELECT topic, partition_no, max(offset_no) + 1 AS high_offset FROM messages WHERE subscribed GROUP BY ALL)
LEFT JOIN positions USING (topic, partition_no)
