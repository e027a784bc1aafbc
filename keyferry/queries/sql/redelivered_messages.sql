SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       sum(deliveries - 1)::BIGINT AS extra_deliveries, max(deliveries) AS max_deliveries
FROM (SELECT topic, partition_no, offset_no, count(*) AS deliveries,
             offset_no - row_number() OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS stretch
      FROM change_log GROUP BY 1, 2, 3 HAVING deliveries > 1)
GROUP BY topic, partition_no, stretch
