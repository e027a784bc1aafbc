WITH findings(check_name, table_name, failures) AS (
    SELECT unnest(['missing', 'extra', 'row_comparison', 'range_checksum']), table_name, 0 FROM migrated_tables
    UNION ALL SELECT 'row_count', table_name, abs(source_rows - target_rows) FROM table_sizes
    UNION ALL SELECT if(kind = 'changed', 'row_comparison', kind), table_name, 1 FROM pairs WHERE kind != 'same'
    UNION ALL SELECT 'range_checksum', table_name, 1 FROM key_ranges WHERE NOT matches
    UNION ALL SELECT 'amount_sum', table_name, if(matches, 0, 1) FROM money_totals
    UNION ALL SELECT 'status_counts', 'orders', count(*) FROM status_totals
              WHERE table_name = 'orders' AND NOT matches
    UNION ALL SELECT 'marker', 'orders', 1 - count(*) FROM document_rows
              WHERE table_name = 'orders' AND id = 999999 AND status = 'PAID'
), checks AS (
    SELECT check_name, table_name, sum(failures)::BIGINT AS failures FROM findings GROUP BY ALL
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status
FROM (SELECT * FROM checks
      UNION ALL SELECT 'overall', 'ALL', count(*) FROM checks WHERE failures > 0 AND check_name != 'marker')
