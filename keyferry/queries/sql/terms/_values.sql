-- One row per JSON body with its table's columns as read, and the names of those present and unfit.
SELECT table_name, item,
       max(as_text) FILTER (column_name = 'name') AS name,
       max(as_text) FILTER (column_name = 'email') AS email,
       max(as_text) FILTER (column_name = 'phone') AS phone,
       max(as_text) FILTER (column_name = 'category') AS category,
       max(as_price) FILTER (column_name = 'price') AS price,
       max(as_int) FILTER (column_name = 'stock') AS stock,
       max(as_bigint) FILTER (column_name = 'customer_id') AS customer_id,
       max(as_text) FILTER (column_name = 'status') AS status,
       max(as_amount) FILTER (column_name = 'total_amount') AS total_amount,
       max(as_bigint) FILTER (column_name = 'order_id') AS order_id,
       max(as_bigint) FILTER (column_name = 'product_id') AS product_id,
       max(as_int) FILTER (column_name = 'quantity') AS quantity,
       max(as_price) FILTER (column_name = 'unit_price') AS unit_price,
       max(as_text) FILTER (column_name = 'payment_method') AS payment_method,
       max(as_amount) FILTER (column_name = 'amount') AS amount,
       max(as_text) FILTER (column_name = 'transaction_ref') AS transaction_ref,
       max(as_time) FILTER (column_name = 'created_at') AS created_at,
       max(as_time) FILTER (column_name = 'updated_at') AS updated_at,
       max(as_time) FILTER (field_name = '_source_ts') AS stamp,
       coalesce(list(column_name) FILTER (column_name IS NOT NULL), []) AS present,
       coalesce(list(column_name) FILTER (column_name IS NOT NULL AND is_unfit), []) AS unfit
FROM (SELECT f.*, c.column_name
      FROM {of}_fields f
      LEFT JOIN table_columns c ON c.table_name = f.table_name AND c.column_name = f.field_name)
GROUP BY table_name, item
