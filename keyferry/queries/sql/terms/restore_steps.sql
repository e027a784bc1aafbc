SELECT * FROM catchup_steps WHERE step = 0 OR msg_ts < TIMESTAMPTZ '2025-03-03 10:30:00+00'
