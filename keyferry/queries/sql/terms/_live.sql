-- The rows that are live after a guarded replay.
SELECT * FROM {of}_outcomes
WHERE deletes_ahead = 0 AND outcome != 'rejected'
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY step DESC) = 1
