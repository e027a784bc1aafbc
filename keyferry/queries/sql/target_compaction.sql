SELECT table_name, count(*) FILTER (step = 0) AS base_rows, count(*) FILTER (step > 0) AS changes,
       count(*) FILTER (is_last AND s.op = 'd') AS tombstones_dropped,
       count(t.id) AS live_rows, coalesce(sum(t.id), 0)::DECIMAL(38, 0) AS id_sum, max(t.source_ts) AS newest_ts
FROM migrated_tables
LEFT JOIN (SELECT *, step = max(step) OVER (PARTITION BY table_name, id) AS is_last FROM catchup_steps) s
    USING (table_name)
LEFT JOIN catchup_live t USING (table_name, id, step)
GROUP BY 1
