-- Every key of either side, and whether both have it with exactly equal values.
SELECT table_name, id,
       count(*) FILTER (is_source) AS in_source,
       count(*) FILTER (NOT is_source) AS in_target,
       count(*) = 2 AND count(DISTINCT ({values})) = 1 AS agrees
FROM sides
GROUP BY ALL
