-- uses: messages
-- Row events and schema events, copies included. `place` is the place in log order.
SELECT *, {'file_no': file_no, 'pos': pos, 'row_no': row_no, 'msg_id': msg_id} AS place
FROM (
    SELECT msg_id, received_at, msg_key, kind,
        lower(doc ->> '$.source.db') AS db,
        lower(doc ->> '$.source.table') AS tbl,
        CASE WHEN kind = 'dml' THEN doc ->> '$.op' END AS op,
        doc ->> '$.source.connector' AS connector,
        doc ->> '$.source.name' AS source_name,
        (doc ->> '$.source.server_id')::BIGINT AS server_id,
        ('0' || regexp_extract(doc ->> '$.source.file', '[0-9]*$'))::BIGINT AS file_no,
        (doc ->> '$.source.pos')::BIGINT AS pos,
        (doc ->> '$.source.row')::INTEGER AS row_no,
        (doc ->> '$.source.ts_ms')::BIGINT AS commit_ms,
        (doc ->> '$.ts_ms')::BIGINT AS sent_ms,
        doc ->> '$.historyRecord' AS history,
        map_from_entries(list_sort(list_transform(
            map_entries(from_json(doc -> '$.before', '"MAP(VARCHAR, VARCHAR)"')),
            lambda e: {'key': lower(e.key), 'value': e.value}))) AS before_image,
        map_from_entries(list_sort(list_transform(
            map_entries(from_json(doc -> '$.after', '"MAP(VARCHAR, VARCHAR)"')),
            lambda e: {'key': lower(e.key), 'value': e.value}))) AS after_image
    FROM messages
    WHERE kind IN ('dml', 'ddl')
)
