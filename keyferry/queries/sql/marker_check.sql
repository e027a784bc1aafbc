SELECT id AS order_id, s.status AS source_status, t.status AS target_status, s.source_ts, t.source_ts AS stored_ts,
       coalesce(t.status = 'PAID', false) AS passed,
       (epoch_us(s.source_ts) - epoch_us(t.source_ts)) / 1e6 AS seconds_behind,
       coalesce(seconds_behind <= 0, false) AS is_latest
FROM (SELECT 'orders' AS table_name, 999999::BIGINT AS id)
LEFT JOIN source_rows s USING (table_name, id)
LEFT JOIN document_rows t USING (table_name, id)
