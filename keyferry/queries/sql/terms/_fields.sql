-- One row per field of each JSON body, read as every type, and one row without a name for the body itself.
SELECT * EXCLUDE (entry),
       entry.key AS field_name,
       coalesce(json_type(entry.value), 'NULL') AS json_kind,
       CASE WHEN json_kind IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN entry.value ->> '$' END AS as_text,
       CASE WHEN regexp_full_match(as_text, '-?\d+') THEN try_cast(as_text AS BIGINT) END AS as_bigint,
       try_cast(as_bigint AS INT) AS as_int,
       CASE WHEN regexp_full_match(as_text, '-?\d+(\.\d+)?') THEN try_cast(as_text AS DECIMAL(12, 2)) END AS as_amount,
       try_cast(as_amount AS DECIMAL(10, 2)) AS as_price,
       CASE WHEN as_bigint BETWEEN -62135596800000000 AND 253402300799999999 THEN make_timestamptz(as_bigint)
            WHEN regexp_full_match(as_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(as_text AS TIMESTAMPTZ)
            WHEN regexp_full_match(as_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?')
                THEN try_cast(as_text || 'Z' AS TIMESTAMPTZ)
       END AS as_time,
       json_kind != 'NULL' AND CASE
           WHEN field_name IN ('id', 'customer_id', 'order_id', 'product_id') THEN as_bigint IS NULL
           WHEN field_name IN ('stock', 'quantity') THEN as_int IS NULL
           WHEN field_name IN ('price', 'unit_price') THEN as_price IS NULL
           WHEN field_name IN ('total_amount', 'amount') THEN as_amount IS NULL
           WHEN field_name IN ('created_at', 'updated_at', '_source_ts') THEN as_time IS NULL
           ELSE as_text IS NULL
       END AS is_unfit
FROM (SELECT * EXCLUDE (body),
             unnest(list_append(map_entries(try_cast(try_cast(body AS JSON) AS MAP(VARCHAR, JSON))), NULL)) AS entry
      FROM {of}_objects)
