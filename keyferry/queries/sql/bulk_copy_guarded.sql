SELECT table_name, id, {values}, source_ts,
       CASE WHEN in_target = 0 THEN 'inserted' WHEN in_source = 0 THEN 'untouched' WHEN NOT is_source THEN 'kept'
            WHEN agrees AND source_ts = lead(source_ts) OVER best_first THEN 'unchanged'
            ELSE 'updated' END AS action
FROM sides JOIN exact_pairs USING (table_name, id)
WINDOW best_first AS (PARTITION BY table_name, id ORDER BY source_ts DESC NULLS LAST, is_source DESC)
QUALIFY row_number() OVER best_first = 1
