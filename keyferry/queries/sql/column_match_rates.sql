WITH verdicts(table_name, column_name, agrees) AS (
    SELECT table_name, column_name, reason IS NULL FROM field_comparisons
    UNION ALL SELECT table_name, '*', kind = 'same' FROM pairs WHERE kind IN ('same', 'changed')
    UNION ALL SELECT table_name, unnest([column_name, '*']), NULL FROM table_columns
)
SELECT table_name, column_name, count(agrees) AS compared, count(*) FILTER (agrees) AS matched,
       matched / nullif(compared, 0) AS match_ratio
FROM verdicts
GROUP BY 1, 2
