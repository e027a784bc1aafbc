SELECT table_name, id, {values}, offset_no
FROM catchup_steps
QUALIFY step = max(step) OVER (PARTITION BY table_name, id) AND op IS DISTINCT FROM 'd'
