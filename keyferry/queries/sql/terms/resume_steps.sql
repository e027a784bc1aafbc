SELECT *, 0 AS step FROM document_rows UNION ALL BY NAME SELECT * FROM unconsumed_changes
