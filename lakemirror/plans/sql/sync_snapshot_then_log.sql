-- uses: row_changes, cells
WITH changes AS (
    SELECT msg_id, op, place, image['member_id']::BIGINT AS member_id,
        bool_or(op = 'd') OVER (PARTITION BY member_id ORDER BY place DESC) AS removed
    FROM row_changes WHERE name = 'crm.members' AND op <> 'r' AND image['member_id'] IS NOT NULL
), changed AS (
    SELECT member_id,
        arg_max([as_string], place) FILTER (column_name = 'nick') AS nick,
        arg_max([as_string], place) FILTER (column_name = 'email') AS email,
        arg_max([as_string], place) FILTER (column_name = 'address') AS address,
        arg_max([as_int], place) FILTER (column_name = 'points') AS points,
        arg_max([as_float], place) FILTER (column_name = 'score') AS score,
        arg_max([as_boolean], place) FILTER (column_name = 'vip') AS vip,
        arg_max([as_string], place) FILTER (column_name = 'birth_time') AS birth_time,
        arg_max([as_int], place) FILTER (column_name = 'signup_time') AS signup_time,
        arg_max([as_bigint], place) FILTER (column_name = 'seen_time') AS seen_time
    FROM changes JOIN cells USING (msg_id) WHERE NOT removed GROUP BY member_id
), kept AS (
    SELECT * FROM member_dump ANTI JOIN (SELECT * FROM changes WHERE op = 'd') USING (member_id)
)
SELECT member_id,
    coalesce(c.nick, [k.nick])[1] AS nick,
    coalesce(c.email, [k.email])[1] AS email,
    coalesce(c.address, [k.address])[1] AS address,
    coalesce(c.points, [try_cast(k.points AS INTEGER)])[1] AS points,
    coalesce(c.score, [k.score])[1] AS score,
    coalesce(c.vip, [k.vip])[1] AS vip,
    coalesce(c.birth_time, [strftime(k.birth_time, '%Y-%m-%d %H:%M:%S')])[1] AS birth_time,
    coalesce(c.signup_time, [k.signup_time])[1] AS signup_time,
    coalesce(c.seen_time, [k.seen_time])[1] AS seen_time,
    if(c.member_id IS NULL, 'snapshot', 'log') AS origin
FROM kept k FULL JOIN changed c USING (member_id)
