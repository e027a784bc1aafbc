SELECT *, sum(backlog) OVER (PARTITION BY group_name)::BIGINT AS total_backlog
FROM (SELECT group_name, topic, partition_no, low_offset, high_offset, committed_offset,
             high_offset - committed_offset AS lag,
             greatest(high_offset - greatest(low_offset, committed_offset), 0) AS backlog
      FROM (SELECT group_name FROM offset_commits UNION SELECT 'cdc-consumer-group')
      CROSS JOIN (SELECT topic, partition_no, min(offset_no) AS low_offset, max(offset_no) + 1 AS high_offset
                  FROM messages WHERE subscribed GROUP BY ALL)
      LEFT JOIN (SELECT * FROM offset_commits
                 QUALIFY committed_offset >= 0 AND row_number() OVER (
                     PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, committed_offset DESC) = 1
                ) USING (group_name, topic, partition_no))
