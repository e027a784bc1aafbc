SELECT *, 0 AS step FROM document_rows
UNION ALL BY NAME SELECT * FROM changes JOIN positions USING (topic, partition_no) WHERE offset_no < committed_offset
