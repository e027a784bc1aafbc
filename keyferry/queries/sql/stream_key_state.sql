SELECT table_name, id, w.id IS NOT NULL AS live, source_ts, offset_no AS winner_offset, last_delete_offset, last_offset
FROM (SELECT table_name, id, max(offset_no) FILTER (op = 'd') AS last_delete_offset, max(offset_no) AS last_offset
      FROM changes GROUP BY ALL)
LEFT JOIN log_live w USING (table_name, id)
