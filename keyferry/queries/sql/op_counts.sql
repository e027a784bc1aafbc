SELECT coalesce(table_name, 'TOTAL') AS table_name, count(topic) AS messages,
       count(id) FILTER (op = 'c') AS inserts, count(id) FILTER (op = 'u') AS updates,
       count(id) FILTER (op = 'r') AS reads, count(id) FILTER (op = 'd') AS deletes,
       count(*) FILTER (NOT is_change) AS unusable,
       count(DISTINCT (table_name, id)) FILTER (is_change) AS changed_ids
FROM migrated_tables LEFT JOIN (SELECT * FROM messages WHERE subscribed) USING (table_name)
GROUP BY ROLLUP (table_name)
