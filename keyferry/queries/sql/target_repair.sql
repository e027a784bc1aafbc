SELECT table_name, id,
       CASE WHEN stored_ts > TIMESTAMPTZ '2025-03-03 10:00:00+00' THEN 'skip'
            WHEN kind = 'missing' THEN 'insert' WHEN kind = 'extra' THEN 'delete' ELSE 'replace' END AS action,
       action != 'delete' AS live,
       if(action = 'skip', stored_ts, source_ts) AS source_ts
FROM pairs
WHERE kind != 'same'
