SELECT table_name, partition_no, offset_no, id, op, source_ts, stored_ts,
       (epoch_us(stored_ts) - epoch_us(source_ts)) / 1e6 AS late_seconds
FROM log_outcomes
WHERE outcome = 'rejected'
