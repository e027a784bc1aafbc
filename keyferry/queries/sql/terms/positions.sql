-- The main group's committed position in each partition that has one.
SELECT topic, partition_no, committed_offset
FROM offset_commits
WHERE group_name = 'cdc-consumer-group'
QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY committed_at DESC, committed_offset DESC) = 1
    AND committed_offset >= 0
