-- uses: keyed_events, listed, first_copies
SELECT db, tbl, row_key, epoch_ms(commit_ms)::DATE AS commit_day,
    CASE WHEN arg_min(op, place) = 'c'
        THEN if(arg_max(op, place) = 'd', 'transient', 'insert')
        ELSE if(arg_max(op, place) = 'd', 'delete', 'update')
    END AS net_op,
    count(*) AS changes, arg_max(msg_id, place) AS last_msg_id
FROM keyed_events JOIN listed USING (db, tbl) JOIN first_copies USING (msg_id)
WHERE op IN ('c', 'u', 'd') AND row_key IS NOT NULL
GROUP BY 1, 2, 3, 4
