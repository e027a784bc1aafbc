-- Each column from the last version that sets it. A version without a list of fields sets them all.
SELECT table_name, id,
       arg_max_null(name, step) FILTER (coalesce('name' IN present, true)) AS name,
       arg_max_null(email, step) FILTER (coalesce('email' IN present, true)) AS email,
       arg_max_null(phone, step) FILTER (coalesce('phone' IN present, true)) AS phone,
       arg_max_null(category, step) FILTER (coalesce('category' IN present, true)) AS category,
       arg_max_null(price, step) FILTER (coalesce('price' IN present, true)) AS price,
       arg_max_null(stock, step) FILTER (coalesce('stock' IN present, true)) AS stock,
       arg_max_null(customer_id, step) FILTER (coalesce('customer_id' IN present, true)) AS customer_id,
       arg_max_null(status, step) FILTER (coalesce('status' IN present, true)) AS status,
       arg_max_null(total_amount, step) FILTER (coalesce('total_amount' IN present, true)) AS total_amount,
       arg_max_null(order_id, step) FILTER (coalesce('order_id' IN present, true)) AS order_id,
       arg_max_null(product_id, step) FILTER (coalesce('product_id' IN present, true)) AS product_id,
       arg_max_null(quantity, step) FILTER (coalesce('quantity' IN present, true)) AS quantity,
       arg_max_null(unit_price, step) FILTER (coalesce('unit_price' IN present, true)) AS unit_price,
       arg_max_null(payment_method, step) FILTER (coalesce('payment_method' IN present, true)) AS payment_method,
       arg_max_null(amount, step) FILTER (coalesce('amount' IN present, true)) AS amount,
       arg_max_null(transaction_ref, step) FILTER (coalesce('transaction_ref' IN present, true)) AS transaction_ref,
       arg_max_null(created_at, step) FILTER (coalesce('created_at' IN present, true)) AS created_at,
       arg_max_null(updated_at, step) FILTER (coalesce('updated_at' IN present, true)) AS updated_at,
       max(source_ts) AS source_ts, count(*) AS versions, count(present) AS patches
FROM {of}_versions
GROUP BY 1, 2
