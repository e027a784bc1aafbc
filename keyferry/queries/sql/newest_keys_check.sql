SELECT table_name, if(is_source, 'source', 'target') AS side, id,
       (row_number() OVER (PARTITION BY table_name, is_source ORDER BY id DESC))::INT AS rank_no,
       count(*) OVER (PARTITION BY table_name, id) = 2 AS found
FROM sides
QUALIFY rank_no <= 1000
