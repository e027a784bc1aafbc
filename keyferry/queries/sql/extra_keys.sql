SELECT table_name, id, source_ts AS stored_ts,
       coalesce(source_ts > TIMESTAMPTZ '2025-03-03 10:00:00+00', false) AS after_export
FROM document_rows ANTI JOIN source_rows USING (table_name, id)
