SELECT unnest(['customers', 'products', 'orders', 'order_items', 'payments']) AS table_name
