SELECT coalesce(table_name, 'TOTAL') AS table_name,
       count(*) FILTER (step = 0) AS rows_before,
       count(*) FILTER (step > 0 AND outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'deleted') AS deleted,
       count(*) FILTER (outcome = 'delete_noop') AS delete_noop,
       count(DISTINCT (table_name, id)) FILTER (deletes_ahead = 0) AS rows_after
FROM migrated_tables LEFT JOIN catchup_outcomes USING (table_name)
GROUP BY ROLLUP (table_name)
