SELECT window_start, count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes, count(*) / 5 AS ops_per_second,
       (sum(count(*)) OVER (ORDER BY window_start))::BIGINT AS total_ops
FROM (SELECT op, time_bucket(INTERVAL 5 SECONDS, coalesce(commit_ts, msg_ts)) AS window_start
      FROM messages WHERE is_change AND op != 'r')
GROUP BY 1
