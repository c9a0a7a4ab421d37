-- uses: column_claims
-- The final columns of every keyed table's target.
SELECT db, tbl, (row_number() OVER (PARTITION BY db, tbl ORDER BY turn))::INTEGER AS ordinal,
    column_name, target_type, is_key, origin
FROM (
    FROM column_claims
    QUALIFY row_number() OVER (PARTITION BY db, tbl, column_name ORDER BY origin <> 'stamp', turn) = 1
)
