SELECT table_name, time_bucket(INTERVAL 5 SECONDS, msg_ts) AS window_start,
       count(id) FILTER (op = 'c') AS inserts, count(id) FILTER (op = 'u') AS updates,
       count(id) FILTER (op = 'r') AS reads, count(id) FILTER (op = 'd') AS deletes,
       count(*) FILTER (NOT is_change) AS unusable
FROM messages
WHERE subscribed
GROUP BY 1, 2
