WITH judged AS (
    SELECT request_id, r.table_name, row_id,
           CASE WHEN s.id IS NULL THEN 'not_found'
                WHEN request_id = min(request_id) OVER (PARTITION BY r.table_name, row_id) THEN 'deleted'
                ELSE 'already_deleted' END AS outcome
    FROM requests r LEFT JOIN source_rows s ON s.table_name = r.table_name AND s.id = row_id
    WHERE verb = 'delete' AND r.table_name IN ('order_items', 'payments')
)
SELECT judged.*, source_rows - count(*) FILTER (outcome = 'deleted') OVER (PARTITION BY table_name) AS rows_left
FROM judged JOIN table_sizes USING (table_name)
