SELECT table_name,
       (SELECT count(*) FROM source_rows WHERE table_name = m.table_name) AS source_rows,
       (SELECT count(*) FROM target_docs WHERE table_name = m.table_name) AS target_rows
FROM migrated_tables m
