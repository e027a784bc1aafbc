SELECT *, -pow(2, 64)::HUGEINT AS step FROM source_rows
UNION ALL BY NAME
SELECT table_name, row_id AS id, {values}, request_id AS step,
       [c FOR c IN present IF c != 'created_at'] || ['updated_at'] AS present
FROM (SELECT * REPLACE (if(table_name = 'order_items', NULL, requested_at) AS updated_at) FROM requests)
WHERE verb = 'update'
  AND request_id IN (SELECT item FROM payload_objects WHERE json_type(try_cast(body AS JSON)) = 'OBJECT')
