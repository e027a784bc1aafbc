SELECT *
FROM (SELECT request_id, column_name, table_name,
             CASE WHEN list_contains(unfit, column_name) THEN 'bad_type'
                  WHEN shown IS NULL THEN if(required, 'not_null', NULL)
                  WHEN length(shown) > max_length THEN 'too_long'
                  WHEN parent_table IS NOT NULL
                       AND parent_table || ':' || shown NOT IN (SELECT table_name || ':' || id FROM source_rows)
                      THEN 'foreign_key'
                  WHEN column_name = 'email' AND (
                      shown IN (SELECT email FROM src_customers)
                      OR request_id > min(request_id) OVER (PARTITION BY column_name, shown)) THEN 'unique'
             END AS violation
      FROM insert_cells JOIN insert_rows USING (table_name, id)
      WHERE column_type != 'time')
WHERE violation IS NOT NULL
