SELECT table_name, id, if(had IS NULL, 'missing', 'stale') AS fault, {values}, source_ts
FROM (SELECT table_name, id, {values}, source_ts FROM committed_live
      EXCEPT SELECT table_name, id, {values}, source_ts FROM document_rows)
LEFT JOIN (SELECT table_name, id, true AS had FROM document_rows) USING (table_name, id)
UNION ALL BY NAME
SELECT table_name, id, 'undeleted' AS fault FROM document_rows ANTI JOIN committed_live USING (table_name, id)
