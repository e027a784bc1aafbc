SELECT topic, partition_no, offset_no,
       CASE WHEN NOT subscribed THEN 'unknown_topic'
            WHEN envelope IS NULL THEN 'undecodable'
            WHEN coalesce(op, '') NOT IN ('c', 'u', 'r', 'd') THEN 'unknown_op'
            WHEN json_type(image) IS DISTINCT FROM 'OBJECT' THEN 'missing_image'
            ELSE 'bad_id' END AS reason,
       msg_key, msg_value, msg_ts
FROM messages
WHERE NOT is_change AND NOT is_tombstone
