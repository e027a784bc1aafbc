SELECT table_name,
       (id - ((id::HUGEINT - coalesce(lowest, 0)) % 100000 + 100000) % 100000)::BIGINT AS range_start,
       count(*) FILTER (is_source) AS source_rows,
       count(*) FILTER (NOT is_source) AS target_rows,
       sum(if(is_source, id, 0))::DECIMAL(38, 0) AS source_id_sum,
       sum(if(is_source, 0, id))::DECIMAL(38, 0) AS target_id_sum,
       source_rows = target_rows AND source_id_sum = target_id_sum AS matches
FROM sides LEFT JOIN (SELECT table_name, min(id) AS lowest FROM source_rows GROUP BY ALL) USING (table_name)
GROUP BY 1, 2
