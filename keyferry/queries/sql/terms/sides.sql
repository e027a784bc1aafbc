SELECT *, true AS is_source FROM source_rows UNION ALL BY NAME SELECT *, false AS is_source FROM document_rows
