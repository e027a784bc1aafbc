-- Every source row with its row clock and chunk.
SELECT table_name, id, {values},
       coalesce(updated_at, created_at, TIMESTAMPTZ '2025-03-03 10:00:00+00') AS source_ts,
       (id - (id % 10000 + 10000) % 10000) // 10000 AS chunk_id
FROM (SELECT 'customers' AS table_name, * FROM src_customers
      UNION ALL BY NAME SELECT 'products' AS table_name, * FROM src_products
      UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM src_orders
      UNION ALL BY NAME SELECT 'order_items' AS table_name, * FROM src_order_items
      UNION ALL BY NAME SELECT 'payments' AS table_name, * FROM src_payments)
