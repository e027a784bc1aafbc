SELECT table_name, (id - (id % 10000 + 10000) % 10000) // 10000 AS chunk_id,
       count(s.id) AS rows_read,
       count(*) FILTER (t.id IS NULL) AS inserted,
       count(s.id) FILTER (t.id IS NOT NULL AND coalesce(t.source_ts <= s.source_ts, true)) AS replaced,
       count(*) FILTER (t.source_ts > s.source_ts) AS kept,
       count(*) AS target_rows
FROM uncopied_rows s FULL JOIN document_rows t USING (table_name, id)
GROUP BY 1, 2
HAVING rows_read > 0
