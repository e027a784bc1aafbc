SELECT table_name, status,
       count(*) FILTER (is_source) AS source_rows,
       count(*) FILTER (NOT is_source) AS target_rows,
       source_rows = target_rows AS matches
FROM sides
WHERE table_name IN ('orders', 'payments')
GROUP BY 1, 2
