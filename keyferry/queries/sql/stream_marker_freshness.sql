SELECT time_bucket(INTERVAL 30 SECONDS, msg_ts) AS window_start, count(*) AS beats, max(source_ts) AS newest_ts,
       last(status ORDER BY source_ts, step) AS status,
       max(epoch_us(msg_ts) - epoch_us(source_ts)) / 1e6 AS max_delay_seconds
FROM changes
WHERE table_name = 'orders' AND id = 999999 AND op != 'd'
GROUP BY 1
