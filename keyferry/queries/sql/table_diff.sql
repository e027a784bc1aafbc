SELECT table_name, id, kind, differing_columns FROM pairs
