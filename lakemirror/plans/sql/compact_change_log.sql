-- uses: keyed_events, first_copies, cells
WITH counted AS (
    SELECT *, max(place) FILTER (op = 'd') OVER (PARTITION BY db, tbl, row_key) AS deleted
    FROM keyed_events JOIN first_copies USING (msg_id)
    WHERE kind = 'ddl' OR op IN ('r', 'c', 'u', 'd')
)
SELECT msg_id, if(kind = 'ddl', 'schema', 'keyless') AS kept_as FROM counted WHERE row_key IS NULL
UNION
SELECT msg_id, 'delete' FROM counted WHERE row_key IS NOT NULL AND place = deleted
UNION
SELECT arg_max(msg_id, place), 'values'
FROM counted JOIN cells USING (msg_id)
WHERE row_key IS NOT NULL AND (deleted IS NULL OR place > deleted)
GROUP BY db, tbl, row_key, column_name
