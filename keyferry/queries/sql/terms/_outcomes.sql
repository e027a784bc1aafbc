-- What each step of a guarded replay does. A delete ends a row's life; steps up to 0 are its starting state.
SELECT *,
       max(source_ts) OVER earlier AS stored_ts,
       CASE WHEN op = 'd' THEN if(count(*) OVER earlier > 0, 'deleted', 'delete_noop')
            WHEN count(*) OVER earlier = 0 THEN 'inserted'
            WHEN source_ts < stored_ts THEN 'rejected'
            ELSE 'updated' END AS outcome
FROM (SELECT *, count(*) FILTER (op = 'd') OVER (PARTITION BY table_name, id ORDER BY step DESC) AS deletes_ahead
      FROM {of}_steps)
WINDOW earlier AS (
    PARTITION BY table_name, id, deletes_ahead ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
