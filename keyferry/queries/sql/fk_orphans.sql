SELECT table_name, id, column_name, parent_table, parent_id,
       (parent_table, parent_id) IN (SELECT table_name, id FROM source_rows) AS parent_in_source
FROM (SELECT *, try_cast(shown AS BIGINT) AS parent_id FROM document_cells) c
ANTI JOIN document_keys p ON p.table_name = c.parent_table AND p.id = c.parent_id
WHERE parent_table IS NOT NULL AND parent_id IS NOT NULL
