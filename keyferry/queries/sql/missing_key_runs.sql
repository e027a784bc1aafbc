SELECT table_name, min(id) AS first_id, max(id) AS last_id, count(*) AS missing
FROM (SELECT table_name, id, t.id AS held_id, count(t.id) OVER (PARTITION BY table_name ORDER BY id) AS run
      FROM source_rows LEFT JOIN document_keys t USING (table_name, id))
WHERE held_id IS NULL
GROUP BY table_name, run
