WITH versions AS (
    SELECT *, step = max(step) OVER (PARTITION BY table_name, id) AS is_last, ({values}) AS content
    FROM (SELECT * REPLACE (0 AS created_at, 0 AS updated_at) FROM changes)
)
SELECT table_name, id, g.offset_no AS guard_offset, g.source_ts AS guard_ts,
       l.offset_no AS log_offset, l.source_ts AS log_ts, l.op AS log_op,
       g.content IS DISTINCT FROM l.content AS values_differ
FROM (SELECT * FROM versions SEMI JOIN log_live USING (table_name, id, step)) g
JOIN versions l USING (table_name, id)
WHERE l.is_last AND NOT g.is_last
