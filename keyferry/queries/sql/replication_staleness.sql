SELECT table_name, count(id) AS compared, count(id) FILTER (gap IS NULL) AS unstamped,
       count(*) FILTER (gap > 0) AS behind, count(*) FILTER (gap = 0) AS level, count(*) FILTER (gap < 0) AS ahead,
       max(gap) FILTER (gap > 0) / 1e6 AS max_seconds, avg(gap) FILTER (gap > 0) / 1e6 AS mean_seconds
FROM migrated_tables
LEFT JOIN (SELECT table_name, id, epoch_us(s.source_ts) - epoch_us(t.source_ts) AS gap
           FROM source_rows s JOIN document_rows t USING (table_name, id)) USING (table_name)
GROUP BY 1
