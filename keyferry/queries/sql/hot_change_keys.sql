SELECT table_name, id, count(*) AS changes, (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS table_changes
FROM messages
WHERE is_change
GROUP BY 1, 2
QUALIFY changes * 100 >= table_changes
