-- uses: keyed_events, first_copies
WITH RECURSIVE moves AS (
    SELECT db, tbl, file_no, pos, row_no, row_number() OVER (ORDER BY file_no, pos, row_no, db, tbl) AS id,
        any_value(row_key) FILTER (op = 'd') AS old_key, any_value(row_key) FILTER (op = 'c') AS new_key
    FROM keyed_events JOIN first_copies USING (msg_id)
    WHERE row_key IS NOT NULL
    GROUP BY db, tbl, file_no, pos, row_no
    HAVING count(*) FILTER (op = 'd') = 1 AND count(*) FILTER (op = 'c') = 1 AND old_key <> new_key
), successors AS (
    SELECT a.id, min(b.id) AS next_id, arg_min(b.new_key, b.id) AS next_key
    FROM moves a JOIN moves b ON a.db = b.db AND a.tbl = b.tbl AND a.new_key = b.old_key AND a.id < b.id
    GROUP BY a.id
), walks AS (
    SELECT id, id AS reached, new_key AS last_key, 1::BIGINT AS steps FROM moves
    UNION ALL
    SELECT walks.id, next_id, next_key, steps + 1 FROM walks JOIN successors ON successors.id = reached
)
SELECT db, tbl, file_no, pos, row_no, old_key, new_key,
    arg_max(last_key, steps) AS final_key, max(steps) AS hops
FROM moves JOIN walks USING (id)
GROUP BY ALL
