-- The source rows in chunks that never finished.
SELECT * FROM source_rows ANTI JOIN (SELECT * FROM chunk_log WHERE status = 'done') USING (table_name, chunk_id)
