-- uses: statements, first_copies, log_events
WITH versions AS (
    SELECT db, tbl, (row_number() OVER by_table)::INTEGER AS version, msg_id,
        lower(array_to_string(list_transform(
            list_sort(from_json(description -> '$.columns',
                '[{"position": "INTEGER", "name": "VARCHAR", "typeName": "VARCHAR"}]')),
            lambda c: c.name || ':' || c.typeName), ',')) AS column_list,
        lower(coalesce(array_to_string(description ->> '$.primaryKeyColumnNames[*]', ','), '')) AS key_columns,
        place AS since, lead(place) OVER by_table AS until
    FROM statements JOIN first_copies USING (msg_id)
    WHERE description IS NOT NULL
    WINDOW by_table AS (PARTITION BY db, tbl ORDER BY place)
)
SELECT v.db, v.tbl, version, v.msg_id, column_list, key_columns,
    count(*) FILTER (place > since AND (until IS NULL OR place < until)) AS row_events
FROM versions v
LEFT JOIN (SELECT db, tbl, place FROM log_events JOIN first_copies USING (msg_id) WHERE kind = 'dml')
    USING (db, tbl)
GROUP BY ALL
