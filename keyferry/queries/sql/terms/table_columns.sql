-- The columns of the migrated tables, other than id.
SELECT * FROM (VALUES
    ('customers', 1, 'name', 'text', true, 100, NULL),
    ('customers', 2, 'email', 'text', true, 150, NULL),
    ('customers', 3, 'phone', 'text', false, 20, NULL),
    ('customers', 4, 'created_at', 'time', false, NULL, NULL),
    ('customers', 5, 'updated_at', 'time', false, NULL, NULL),
    ('products', 1, 'name', 'text', true, 200, NULL),
    ('products', 2, 'category', 'text', false, 50, NULL),
    ('products', 3, 'price', 'price', true, NULL, NULL),
    ('products', 4, 'stock', 'int', false, NULL, NULL),
    ('products', 5, 'created_at', 'time', false, NULL, NULL),
    ('products', 6, 'updated_at', 'time', false, NULL, NULL),
    ('orders', 1, 'customer_id', 'bigint', true, NULL, 'customers'),
    ('orders', 2, 'status', 'text', false, 20, NULL),
    ('orders', 3, 'total_amount', 'amount', false, NULL, NULL),
    ('orders', 4, 'created_at', 'time', false, NULL, NULL),
    ('orders', 5, 'updated_at', 'time', false, NULL, NULL),
    ('order_items', 1, 'order_id', 'bigint', true, NULL, 'orders'),
    ('order_items', 2, 'product_id', 'bigint', true, NULL, 'products'),
    ('order_items', 3, 'quantity', 'int', true, NULL, NULL),
    ('order_items', 4, 'unit_price', 'price', true, NULL, NULL),
    ('order_items', 5, 'created_at', 'time', false, NULL, NULL),
    ('payments', 1, 'order_id', 'bigint', true, NULL, 'orders'),
    ('payments', 2, 'payment_method', 'text', true, 20, NULL),
    ('payments', 3, 'amount', 'amount', true, NULL, NULL),
    ('payments', 4, 'status', 'text', false, 20, NULL),
    ('payments', 5, 'transaction_ref', 'text', false, 100, NULL),
    ('payments', 6, 'created_at', 'time', false, NULL, NULL),
    ('payments', 7, 'updated_at', 'time', false, NULL, NULL)
) AS declared(table_name, ordinal, column_name, column_type, required, max_length, parent_table)
