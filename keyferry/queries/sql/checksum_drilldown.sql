SELECT table_name, width, id - (id % width + width) % width AS range_start,
       sum(in_source)::BIGINT AS source_rows, sum(in_target)::BIGINT AS target_rows
FROM (SELECT *, unnest([100000, 10000, 1000, 100])::BIGINT AS width FROM exact_pairs)
GROUP BY 1, 2, 3
HAVING NOT bool_and(agrees)
