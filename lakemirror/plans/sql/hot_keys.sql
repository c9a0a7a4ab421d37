-- uses: keyed_events, listed, first_copies
SELECT db, tbl,
    (row_number() OVER (PARTITION BY db, tbl ORDER BY count(*) DESC, row_key))::INTEGER AS key_rank,
    row_key, count(*) AS changes, count(*) / sum(count(*)) OVER (PARTITION BY db, tbl) AS change_share
FROM keyed_events JOIN listed USING (db, tbl) JOIN first_copies USING (msg_id)
WHERE op IN ('c', 'u', 'd') AND row_key IS NOT NULL
GROUP BY db, tbl, row_key
QUALIFY key_rank <= 10
