SELECT topic, partition_no, committed_at, committed_offset,
       max(offset_no) FILTER (msg_ts <= committed_at) + 1 AS high_offset,
       high_offset - committed_offset AS lag,
       coalesce(committed_offset < lag(committed_offset) OVER in_order, false) AS rewound
FROM (SELECT topic, partition_no, committed_at, max(committed_offset) AS committed_offset
      FROM offset_commits WHERE group_name = 'cdc-consumer-group' GROUP BY ALL)
LEFT JOIN change_log USING (topic, partition_no)
WHERE committed_offset >= 0
GROUP BY 1, 2, 3, 4
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY committed_at)
