-- Every message with its kind, and its payload as `doc` if that is one JSON object.
SELECT *,
    CASE
        WHEN doc IS NULL THEN 'broken'
        WHEN json_exists(doc, '$.historyRecord') THEN 'ddl'
        WHEN json_exists(doc, '$.op') THEN 'dml'
        ELSE 'other'
    END AS kind
FROM (
    SELECT *,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS doc
    FROM change_log
)
