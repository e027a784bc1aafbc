SELECT table_name, (highest + 1) * 10000 AS highest_finished_end, min(chunk_id) * 10000 AS safe_resume_id,
       count(DISTINCT chunk_id) AS pending_chunks,
       count(DISTINCT chunk_id) FILTER (chunk_id < highest) AS skipped_chunks,
       count(*) FILTER (chunk_id < highest) AS skipped_rows,
       count(id) = 0 AS complete
FROM migrated_tables
LEFT JOIN (SELECT table_name, max(chunk_id) AS highest FROM attempts WHERE status = 'done' GROUP BY 1) USING (table_name)
LEFT JOIN uncopied_rows USING (table_name)
GROUP BY 1, 2
