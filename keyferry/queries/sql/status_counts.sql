SELECT * FROM status_totals
