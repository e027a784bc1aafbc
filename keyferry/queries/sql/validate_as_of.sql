SELECT table_name, count(*) FILTER (moving) AS in_flight,
       count(*) FILTER (kind = 'same' AND NOT moving) AS same,
       count(*) FILTER (kind = 'changed' AND NOT moving) AS changed,
       count(*) FILTER (kind = 'missing' AND NOT moving) AS missing,
       count(*) FILTER (kind = 'extra' AND NOT moving) AS extra,
       if(changed + missing + extra = 0, 'PASS', 'FAIL') AS status
FROM migrated_tables
LEFT JOIN (SELECT *, coalesce(greatest(source_ts, stored_ts) > TIMESTAMPTZ '2025-03-03 09:30:00+00', false) AS moving
           FROM pairs) USING (table_name)
GROUP BY 1
