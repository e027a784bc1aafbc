SELECT table_name, source_rows, target_rows,
       if(source_rows = 0, 0, 100 * target_rows / source_rows) AS percent,
       if(table_name = 'TOTAL', NULL, coalesce(state, 'PENDING')) AS checkpoint,
       if(state = 'IN_PROGRESS', coalesce(records_processed, 0), NULL) AS records_processed
FROM (SELECT * FROM table_sizes
      UNION ALL SELECT 'TOTAL', sum(source_rows)::BIGINT, sum(target_rows)::BIGINT FROM table_sizes)
LEFT JOIN (SELECT * FROM checkpoints QUALIFY run_no = max(run_no) OVER ()) USING (table_name)
