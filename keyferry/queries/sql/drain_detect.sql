WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY read_at)
              - row_number() OVER (PARTITION BY run_id, quiet, events_total ORDER BY read_at) AS streak
    FROM (SELECT DISTINCT *, coalesce(lag_total = 0 AND events_total > 0, false) AS quiet FROM consumer_readings)
), timed AS (
    SELECT *, min(read_at) OVER (PARTITION BY run_id, quiet, events_total, streak) AS since,
           quiet AND epoch_us(read_at) - epoch_us(since) >= 10000000 AS long_enough
    FROM numbered
)
SELECT run_id, count(*) AS readings, bool_or(long_enough) AS drained,
       min(read_at) FILTER (long_enough) AS drained_at, min(since) FILTER (long_enough) AS quiet_since,
       arg_min(events_total, read_at) FILTER (long_enough) AS events_at_drain
FROM timed
GROUP BY 1
