SELECT * FROM changes LEFT JOIN positions USING (topic, partition_no)
WHERE committed_offset IS NULL OR offset_no >= committed_offset
