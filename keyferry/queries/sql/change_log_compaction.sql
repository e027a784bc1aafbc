SELECT topic, partition_no, offset_no, msg_key, msg_value, msg_ts, id, if(op = 'd', 'delete', 'upsert') AS kind
FROM (SELECT * FROM log_live UNION ALL SELECT * FROM log_outcomes WHERE op = 'd' AND deletes_ahead = 1)
