SELECT * EXCLUDE (chunk_id) FROM source_rows
