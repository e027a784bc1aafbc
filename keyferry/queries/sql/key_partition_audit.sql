SELECT table_name, id, count(*) AS changes, count(DISTINCT partition_no) AS partitions,
       count(*) FILTER (key_id IS NULL) AS keyless, count(*) FILTER (key_id != id) AS wrong_key
FROM (SELECT *, try_cast(regexp_extract(try_cast(msg_key AS JSON) ->> 'id', '^-?\d+$') AS BIGINT) AS key_id
      FROM messages WHERE is_change)
GROUP BY 1, 2
HAVING partitions > 1 OR keyless + wrong_key > 0
