SELECT topic, partition_no, offset_no, table_name, subscribed,
       CASE WHEN is_tombstone THEN 'tombstone' WHEN id IS NULL THEN 'ignored'
            WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS action,
       id
FROM messages
