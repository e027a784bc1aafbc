SELECT table_name, id, count(*) FILTER (op != 'd') OVER in_order AS version_no, {values},
       source_ts AS valid_from, lead(source_ts) OVER in_order AS valid_to,
       lead(if(op = 'd', 'delete', 'update')) OVER in_order AS ended_by
FROM log_outcomes
WHERE outcome != 'rejected'
WINDOW in_order AS (PARTITION BY table_name, id ORDER BY step)
QUALIFY op != 'd'
