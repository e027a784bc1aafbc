SELECT table_name, chunk_id, count(*) AS missing, min(id) AS first_id, max(id) AS last_id
FROM source_rows ANTI JOIN uncopied_rows USING (table_name, id) ANTI JOIN document_keys USING (table_name, id)
GROUP BY 1, 2
