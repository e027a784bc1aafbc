SELECT table_name, partition_no, offset_no, id, op, source_ts, stored_ts, outcome FROM log_outcomes
