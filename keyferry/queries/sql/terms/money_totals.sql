SELECT table_name, column_name,
       coalesce(sum(coalesce(total_amount, amount)) FILTER (is_source), 0)::DECIMAL(38, 2) AS source_total,
       coalesce(sum(coalesce(total_amount, amount)) FILTER (NOT is_source), 0)::DECIMAL(38, 2) AS target_total,
       target_total - source_total AS difference,
       abs(difference) < 0.10 AS matches,
       count(*) FILTER (list_contains(unfit, column_name)) AS unfit_values
FROM table_columns LEFT JOIN sides USING (table_name)
WHERE column_type = 'amount'
GROUP BY 1, 2
