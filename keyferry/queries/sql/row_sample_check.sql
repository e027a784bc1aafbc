SELECT table_name, id,
       (row_number() OVER (PARTITION BY table_name ORDER BY md5('7:' || id), id))::INT AS sample_no,
       CASE kind WHEN 'same' THEN 'match' WHEN 'changed' THEN 'mismatch' ELSE 'missing' END AS result
FROM pairs
WHERE kind != 'extra'
QUALIFY sample_no <= 100
