-- Each run's checkpoint for each table.
SELECT run_no, table_name,
       CASE WHEN bool_or(damaged) THEN 'ERROR'
            WHEN bool_or(field_name = 'status' AND as_text = 'complete') THEN 'COMPLETE'
            WHEN bool_or(field_name = 'status' AND as_text = 'in_progress') THEN 'IN_PROGRESS'
            ELSE 'PENDING' END AS state,
       max(as_bigint) FILTER (field_name = 'last_processed_id') AS last_processed_id,
       max(as_bigint) FILTER (field_name = 'records_processed') AS records_processed,
       max(as_time) FILTER (field_name = 'timestamp') AS saved_at
FROM (SELECT *, table_name || '.json' AS file_name
      FROM (SELECT DISTINCT run_no, unnest((SELECT list(table_name) FROM migrated_tables)) AS table_name
            FROM checkpoint_files))
LEFT JOIN checkpoint_fields USING (run_no, file_name)
GROUP BY ALL
