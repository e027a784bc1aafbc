SELECT DISTINCT * FROM chunk_log JOIN migrated_tables USING (table_name)
