SELECT run_id, read_at, (epoch_us(read_at) - epoch_us(lag(read_at) OVER in_order)) / 1e6 AS seconds,
       events_total - lag(events_total) OVER in_order AS new_events,
       applied_total - lag(applied_total) OVER in_order AS new_applied,
       errors_total - lag(errors_total) OVER in_order AS new_errors,
       new_applied / seconds AS applied_per_second, lag_total
FROM (SELECT DISTINCT * FROM consumer_readings)
WINDOW in_order AS (PARTITION BY run_id ORDER BY read_at)
