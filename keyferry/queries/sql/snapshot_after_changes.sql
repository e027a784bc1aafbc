SELECT table_name, id,
       CASE WHEN newest IS NULL THEN 'inserted' WHEN was_deleted THEN 'blocked'
            WHEN s.source_ts > newest THEN 'stored' ELSE 'superseded' END AS fate,
       t.id IS NOT NULL AS live, t.source_ts
FROM source_rows s
LEFT JOIN (SELECT table_name, id, bool_or(op = 'd') AS was_deleted, max(source_ts) AS newest
           FROM changes GROUP BY ALL) USING (table_name, id)
LEFT JOIN catchup_live t USING (table_name, id)
