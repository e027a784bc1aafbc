SELECT topic, partition_no, offset_no, table_name, msg_key, msg_value, msg_ts FROM messages WHERE subscribed
