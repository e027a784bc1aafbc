-- Each request to a migrated table once, with its payload as read.
SELECT request_id, verb, row_id, requested_at, v.*
FROM (SELECT DISTINCT * FROM write_requests) JOIN payload_values v ON item = request_id
