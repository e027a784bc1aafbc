SELECT table_name, column_name, target_rows AS documents, target_rows - count(item) AS absent,
       count(*) FILTER (json_kind = 'NULL') AS nulls, count(*) FILTER (is_unfit) AS unfit,
       absent + nulls + unfit AS violations, any_value(lowest) AS first_id
FROM table_columns
JOIN table_sizes USING (table_name)
LEFT JOIN (SELECT *, field_name AS column_name FROM document_fields) USING (table_name, column_name)
LEFT JOIN (SELECT table_name, column_name, min(id) AS lowest FROM document_cells WHERE shown IS NULL GROUP BY ALL)
    USING (table_name, column_name)
WHERE required
GROUP BY 1, 2, 3
