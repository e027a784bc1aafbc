SELECT table_name, item AS id FROM document_objects
