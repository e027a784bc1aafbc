SELECT * FROM catchup_outcomes WHERE deletes_ahead = 0 AND outcome != 'rejected'
