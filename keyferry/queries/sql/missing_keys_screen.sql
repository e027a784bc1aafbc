SELECT table_name, id FROM source_rows EXCEPT SELECT table_name, id FROM document_keys
