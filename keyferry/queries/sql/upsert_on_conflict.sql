WITH versions AS (
    SELECT *, NULL::BIGINT AS request_id FROM src_orders
    UNION ALL
    SELECT row_id, customer_id, if('status' IN present, status, 'PENDING'),
           if('total_amount' IN present, total_amount, 0), requested_at, requested_at, request_id
    FROM requests WHERE verb = 'upsert' AND table_name = 'orders' AND row_id IS NOT NULL
)
SELECT id,
       first(customer_id ORDER BY request_id NULLS FIRST) AS customer_id,
       last(status ORDER BY request_id NULLS FIRST) AS status,
       first(total_amount ORDER BY request_id NULLS FIRST) AS total_amount,
       first(created_at ORDER BY request_id NULLS FIRST) AS created_at,
       last(updated_at ORDER BY request_id NULLS FIRST) AS updated_at,
       CASE count(request_id) WHEN 0 THEN 'untouched' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
FROM versions
GROUP BY id
