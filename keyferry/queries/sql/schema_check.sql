WITH declared AS (
    SELECT table_name, column_name AS field_name, true AS is_declared FROM table_columns
    UNION ALL SELECT table_name, '_source_ts', true FROM migrated_tables
)
SELECT table_name, field_name, count(is_declared) > 0 AS expected,
       any_value(target_rows) - count(item) AS absent,
       count(*) FILTER (json_kind = 'NULL') AS nulls,
       count(*) FILTER (json_kind = 'VARCHAR') AS strings,
       count(*) FILTER (json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
       count(*) FILTER (json_kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_types,
       count(*) FILTER (is_unfit AND is_declared) AS unfit,
       CASE WHEN NOT expected THEN 'EXTRA' WHEN absent + unfit = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM document_fields FULL JOIN declared USING (table_name, field_name) JOIN table_sizes USING (table_name)
WHERE field_name IS NOT NULL AND target_rows > 0
GROUP BY 1, 2
