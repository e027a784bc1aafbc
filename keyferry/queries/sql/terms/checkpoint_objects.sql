SELECT run_no, file_name, json_type(try_cast(content AS JSON)) IS DISTINCT FROM 'OBJECT' AS damaged, content AS body
FROM checkpoint_files
