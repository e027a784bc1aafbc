SELECT table_name,
       CASE WHEN count(m.table_name) = 0 THEN 'UNEXPECTED' WHEN count(doc_id) = 0 THEN 'MISSING'
            ELSE 'PRESENT' END AS status,
       count(doc_id) AS documents, min(doc_id) AS min_id, max(doc_id) AS max_id
FROM migrated_tables m FULL JOIN target_docs USING (table_name)
GROUP BY 1
