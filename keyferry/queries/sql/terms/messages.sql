-- Each message once, with what its envelope says.
SELECT *,
       string_split(topic, '.')[-1] AS table_name,
       regexp_full_match(topic, 'postgres\.public\.(customers|products|orders|order_items|payments)') AS subscribed,
       coalesce(msg_value, '') = '' AS is_tombstone,
       CASE WHEN json_type(try_cast(msg_value AS JSON)) = 'OBJECT' THEN try_cast(msg_value AS JSON) END AS envelope,
       (envelope ->> 'op') AS op,
       CASE WHEN op = 'd' THEN envelope -> 'before' WHEN op IN ('c', 'u', 'r') THEN envelope -> 'after' END AS image,
       try_cast(regexp_extract(image ->> 'id', '^-?\d+$') AS BIGINT) AS id,
       try_cast(regexp_extract(envelope ->> '$.source.ts_ms', '^-?\d+$') AS BIGINT) AS commit_ms,
       CASE WHEN commit_ms BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamptz(commit_ms * 1000) END AS commit_ts,
       subscribed AND id IS NOT NULL AS is_change
FROM (SELECT DISTINCT * FROM change_log)
