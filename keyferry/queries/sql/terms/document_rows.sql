SELECT * EXCLUDE (item, stamp), item AS id, stamp AS source_ts FROM document_values
