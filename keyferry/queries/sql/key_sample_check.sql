SELECT table_name, id,
       (row_number() OVER (PARTITION BY table_name ORDER BY md5('42:' || id), id))::INT AS sample_no,
       t.id IS NOT NULL AS found
FROM source_rows LEFT JOIN document_keys t USING (table_name, id)
QUALIFY sample_no <= 1000
