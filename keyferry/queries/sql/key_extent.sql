SELECT table_name, count(id) AS row_count, min(id) AS min_id, coalesce(max(id), 0) AS max_id,
       coalesce(max(chunk_id) - min(chunk_id) + 1, 0) AS spanned_chunks
FROM migrated_tables LEFT JOIN source_rows USING (table_name)
GROUP BY 1
