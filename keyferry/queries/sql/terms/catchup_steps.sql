SELECT *, 0 AS step FROM source_rows UNION ALL BY NAME SELECT * FROM changes
