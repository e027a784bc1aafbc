SELECT table_name, id, source_ts AS row_clock,
       EXISTS (SELECT * FROM changes c
               WHERE c.table_name = s.table_name AND c.id = s.id AND c.source_ts > s.source_ts) AS superseded
FROM source_rows s
WHERE coalesce(updated_at, created_at) >= (SELECT min(msg_ts) FROM messages WHERE subscribed)
  AND NOT EXISTS (SELECT * FROM changes c
                  WHERE c.table_name = s.table_name AND c.id = s.id AND c.op != 'd'
                    AND abs(epoch_us(c.source_ts) - epoch_us(s.source_ts)) <= if(c.row_ts IS NULL, 1000000, 0))
