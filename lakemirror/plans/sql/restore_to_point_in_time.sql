-- uses: keyed_events, listed, cells
WITH alive AS (
    SELECT msg_id, db, tbl, row_key, place
    FROM keyed_events JOIN listed USING (db, tbl)
    WHERE op IN ('r', 'c', 'u', 'd') AND row_key IS NOT NULL
        AND commit_ms <= epoch_ms(TIMESTAMP '2024-01-01 00:00:00')
    QUALIFY NOT bool_or(op = 'd') OVER (PARTITION BY db, tbl, row_key ORDER BY place DESC)
)
SELECT db, tbl, row_key, column_name, arg_max_null(text, place) AS value_text
FROM alive JOIN cells USING (msg_id)
GROUP BY db, tbl, row_key, column_name
HAVING value_text IS NOT NULL
