-- Each change with its values and source time; step numbers a row's changes in log order.
SELECT m.*, v.* EXCLUDE (table_name),
       CASE WHEN m.table_name = 'order_items' THEN created_at ELSE updated_at END AS row_ts,
       coalesce(row_ts, commit_ts, msg_ts) AS source_ts,
       row_number() OVER (PARTITION BY m.table_name, id ORDER BY offset_no, partition_no) AS step
FROM messages m
LEFT JOIN image_values v ON v.table_name = m.table_name AND v.item = [partition_no, offset_no]
WHERE is_change
