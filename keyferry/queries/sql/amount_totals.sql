SELECT * FROM money_totals
