SELECT *, request_id AS id FROM requests WHERE verb = 'insert'
