SELECT id, email, count(*) OVER (PARTITION BY email) AS holders,
       (SELECT min(s.id) FROM src_customers s WHERE s.email = d.email) AS source_owner_id
FROM document_rows d
WHERE email IS NOT NULL
QUALIFY holders > 1
