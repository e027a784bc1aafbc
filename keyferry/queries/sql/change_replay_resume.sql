SELECT table_name, id, {values}, source_ts, if(step = 0, 'target', 'log') AS origin FROM resume_live
