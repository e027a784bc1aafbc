SELECT table_name, id, partition_no, offset_no, source_ts AS deleted_at,
       count(*) FILTER (op = 'd') OVER whole_row AS deletes,
       (table_name, id) IN (SELECT table_name, id FROM document_keys) AS in_target
FROM changes
WINDOW whole_row AS (PARTITION BY table_name, id)
QUALIFY step = max(step) OVER whole_row AND op = 'd'
