SELECT table_name, id, column_name, reason, source_value, target_value FROM field_comparisons WHERE reason IS NOT NULL
