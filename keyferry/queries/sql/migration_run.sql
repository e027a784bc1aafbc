SELECT table_name, id, {values}, source_ts FROM catchup_live
