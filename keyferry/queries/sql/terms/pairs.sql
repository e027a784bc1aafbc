-- Every key of either side with its kind.
SELECT table_name, id, s.source_ts, t.source_ts AS stored_ts, differing_columns,
       CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra'
            WHEN differing_columns IS NULL THEN 'same' ELSE 'changed' END AS kind
FROM source_rows s
FULL JOIN document_rows t USING (table_name, id)
LEFT JOIN (SELECT table_name, id, string_agg(column_name, ',' ORDER BY ordinal) AS differing_columns
           FROM field_comparisons WHERE reason IS NOT NULL GROUP BY ALL) USING (table_name, id)
