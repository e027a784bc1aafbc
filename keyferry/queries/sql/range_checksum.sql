SELECT * FROM key_ranges
