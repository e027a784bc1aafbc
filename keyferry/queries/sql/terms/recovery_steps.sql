SELECT *, -1 AS step FROM document_rows
UNION ALL BY NAME SELECT *, 0 AS step FROM uncopied_rows
UNION ALL BY NAME SELECT * FROM unconsumed_changes WHERE msg_ts < TIMESTAMPTZ '2025-03-03 10:00:00+00'
