SELECT topic, partition_no, lag(offset_no) OVER in_order + 1 AS first_missing, offset_no - 1 AS last_missing,
       offset_no - first_missing AS missing, lag(msg_ts) OVER in_order AS ts_before, msg_ts AS ts_after
FROM change_log
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing > 0
