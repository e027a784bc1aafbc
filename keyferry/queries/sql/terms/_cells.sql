-- Every value of every row as text.
SELECT *
FROM (SELECT table_name, id, COLUMNS(* EXCLUDE (table_name, id))::VARCHAR
      FROM (SELECT * REPLACE (epoch_us(created_at) AS created_at, epoch_us(updated_at) AS updated_at)
            FROM (SELECT table_name, id, {values} FROM {of}_rows)))
     UNPIVOT INCLUDE NULLS (shown FOR column_name IN ({values}))
JOIN table_columns USING (table_name, column_name)
