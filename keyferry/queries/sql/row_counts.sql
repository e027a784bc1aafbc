SELECT coalesce(table_name, 'TOTAL') AS table_name,
       sum(s.source_rows)::BIGINT AS source_rows, sum(s.target_rows)::BIGINT AS target_rows,
       sum(s.target_rows - s.source_rows)::BIGINT AS difference, bool_and(s.target_rows = s.source_rows) AS matches
FROM table_sizes s
GROUP BY ROLLUP (table_name)
