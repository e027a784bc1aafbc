SELECT table_name, doc_id AS item, doc AS body FROM target_docs JOIN migrated_tables USING (table_name)
