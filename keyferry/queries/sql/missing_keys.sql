SELECT table_name, id, chunk_id, source_ts AS row_clock FROM source_rows ANTI JOIN document_keys USING (table_name, id)
