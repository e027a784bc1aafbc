SELECT table_name, [partition_no, offset_no] AS item, msg_ts, image::VARCHAR AS body
FROM messages
WHERE is_change AND op != 'd'
