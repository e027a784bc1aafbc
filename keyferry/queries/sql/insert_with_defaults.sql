SELECT request_id, table_name,
       coalesce(highest, 0) + row_number() OVER (PARTITION BY table_name ORDER BY request_id) AS id, {values}
FROM (SELECT * REPLACE (
          if(table_name IN ('orders', 'payments') AND 'status' NOT IN present, 'PENDING', status) AS status,
          if(table_name = 'orders' AND 'total_amount' NOT IN present, 0, total_amount) AS total_amount,
          if(table_name = 'products' AND 'stock' NOT IN present, 0, stock) AS stock,
          requested_at AS created_at,
          if(table_name = 'order_items', NULL, requested_at) AS updated_at)
      FROM requests WHERE verb = 'insert')
LEFT JOIN (SELECT table_name, max(id) AS highest FROM source_rows GROUP BY 1) USING (table_name)
