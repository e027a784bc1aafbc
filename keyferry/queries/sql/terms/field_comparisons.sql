-- Every column of every row that is on both sides; reason is null where the sides agree.
SELECT table_name, id, column_name, s.ordinal, s.shown AS source_value, t.shown AS target_value,
       CASE WHEN NOT list_contains(present, column_name) THEN 'absent'
            WHEN list_contains(unfit, column_name) THEN 'unfit'
            WHEN s.column_type IN ('price', 'amount')
                 AND abs(try_cast(s.shown AS DECIMAL(20, 2)) - try_cast(t.shown AS DECIMAL(20, 2))) <= 0.01 THEN NULL
            WHEN s.shown IS DISTINCT FROM t.shown THEN 'value' END AS reason
FROM source_cells s
JOIN document_cells t USING (table_name, id, column_name)
JOIN document_rows USING (table_name, id)
