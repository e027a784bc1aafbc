WITH totals AS (
    SELECT table_name, count(*) AS upserts FROM image_objects GROUP BY 1
), declared AS (
    SELECT table_name, column_name AS field_name, true AS is_declared FROM table_columns
    UNION ALL SELECT table_name, 'id', true FROM migrated_tables
)
SELECT table_name, field_name, is_declared IS NOT NULL AS expected,
       count(item) AS present, any_value(upserts) - count(item) AS absent,
       count(*) FILTER (json_kind = 'NULL') AS nulls,
       count(*) FILTER (is_unfit AND is_declared) AS unfit,
       min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM image_fields FULL JOIN declared USING (table_name, field_name) JOIN totals USING (table_name)
WHERE field_name IS NOT NULL
GROUP BY 1, 2, 3
