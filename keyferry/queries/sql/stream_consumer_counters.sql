SELECT topic, partition_no, deliveries, count(*) FILTER (NOT is_tombstone) AS events,
       count(*) FILTER (is_change) AS applied, events - applied AS errors,
       count(*) FILTER (is_tombstone) AS tombstones, max(offset_no) + 1 AS next_offset, max(msg_ts) AS last_msg_ts
FROM messages
JOIN (SELECT topic, partition_no, count(*) AS deliveries FROM change_log GROUP BY ALL) USING (topic, partition_no)
WHERE subscribed
GROUP BY 1, 2, 3
