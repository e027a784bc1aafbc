WITH unequal AS (
    SELECT DISTINCT table_name, id, true AS is_changed
    FROM source_cells s JOIN recovery_cells t USING (table_name, id, column_name)
    WHERE s.shown IS DISTINCT FROM t.shown
      AND (s.column_type IN ('price', 'amount')
           AND abs(try_cast(s.shown AS DECIMAL(20, 2)) - try_cast(t.shown AS DECIMAL(20, 2))) <= 0.01) IS NOT TRUE
), compared AS (
    SELECT table_name, s.id AS source_id, t.id AS target_id, is_changed
    FROM source_rows s FULL JOIN recovery_rows t USING (table_name, id) LEFT JOIN unequal USING (table_name, id)
)
SELECT table_name, count(source_id) AS source_rows, count(target_id) AS target_rows,
       count(source_id) FILTER (target_id IS NULL) AS missing,
       count(target_id) FILTER (source_id IS NULL) AS extra,
       count(is_changed) AS changed,
       if(missing + extra + changed = 0, 'PASS', 'FAIL') AS status
FROM migrated_tables LEFT JOIN compared USING (table_name)
GROUP BY 1
