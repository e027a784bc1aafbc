WITH RECURSIVE reached(table_name, id, depth) AS (
    SELECT table_name, id, 0 FROM source_rows
    SEMI JOIN (SELECT table_name, row_id AS id FROM write_requests WHERE verb = 'delete') USING (table_name, id)
    UNION
    SELECT child.table_name, child.id, depth + 1
    FROM reached JOIN source_rows child
        ON reached.id = coalesce(customer_id, order_id)
       AND reached.table_name = if(child.table_name = 'orders', 'customers', 'orders')
), still_ordered AS (
    SELECT product_id FROM source_rows ANTI JOIN reached USING (table_name, id) WHERE product_id IS NOT NULL
)
SELECT table_name, id,
       if(table_name = 'products' AND id IN (SELECT * FROM still_ordered), 'blocked', 'deleted') AS outcome,
       min(depth) AS depth
FROM reached
GROUP BY 1, 2
