SELECT DISTINCT table_name, request_id AS item, payload AS body
FROM write_requests JOIN migrated_tables USING (table_name)
