WITH claims(side, table_name, column_name, value) AS (
    SELECT if(is_source, 'source', 'target'), table_name, unnest(['id', 'email']), unnest([id::VARCHAR, email])
    FROM sides
    UNION ALL SELECT 'source', table_name, unnest(['id', 'email']), NULL FROM migrated_tables
    UNION ALL SELECT 'target', table_name, unnest(['id', 'email']), NULL FROM migrated_tables
)
SELECT side, table_name, column_name, count(DISTINCT value) AS distinct_values,
       count(value) FILTER (copy_no = 2) AS repeated_values, count(value) FILTER (copy_no > 1) AS surplus_rows
FROM (SELECT *, row_number() OVER (PARTITION BY side, table_name, column_name, value) AS copy_no FROM claims)
WHERE column_name = 'id' OR table_name = 'customers'
GROUP BY 1, 2, 3
