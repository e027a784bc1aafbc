SELECT run_id, count(*) AS points, min(read_at) AS started_at,
       regr_slope(lag_total, seconds) AS slope, regr_intercept(lag_total, seconds) AS intercept,
       slope < -0.001 AS catching_up, if(catching_up, -intercept / slope, NULL) AS seconds_to_drain
FROM (SELECT *, (epoch_us(read_at) - epoch_us(min(read_at) OVER (PARTITION BY run_id))) / 1e6 AS seconds
      FROM (SELECT DISTINCT * FROM consumer_readings WHERE lag_total > 0))
GROUP BY 1
HAVING points >= 3
