SELECT *, if(state = 'COMPLETE', 0, coalesce(last_processed_id, 0)) AS resume_id FROM checkpoints
