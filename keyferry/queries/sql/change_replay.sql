SELECT table_name, id, {values}, source_ts, partition_no, offset_no FROM log_live
