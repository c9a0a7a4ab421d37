-- uses: statements, first_copies
-- Added columns, found by cutting each statement into tokens and following the bracket depth.
WITH tokens AS (
    SELECT msg_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS n
    FROM (
        SELECT msg_id, list_filter(
            regexp_extract_all(ddl,
                $$(?s)/\*.*?\*/|'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*"|`(?:[^`]|``)*`|[\pL\pN_$]+|\s+|.$$),
            lambda token: token NOT LIKE '/*%') AS parts
        FROM statements JOIN first_copies USING (msg_id)
    )
    WHERE regexp_matches(array_to_string(parts, ''), '(?i)^\s*alter\s+table\b')
), nested AS (
    SELECT *,
        sum((token = '(')::INT - (token = ')')::INT) OVER so_far AS depth,
        regexp_matches(string_agg(token, '') OVER so_far, '(?i)\badd\s*(column\s*)?\($') AS opens_list
    FROM tokens
    WINDOW so_far AS (PARTITION BY msg_id ORDER BY n)
), marked AS (
    SELECT *,
        coalesce(arg_max(opens_list, n) FILTER (token = '(' AND depth = 1) OVER so_far, false)
            AND depth > 0 AS in_list
    FROM nested
    WINDOW so_far AS (PARTITION BY msg_id ORDER BY n)
), cut AS (
    SELECT *,
        opens_list OR (lower(token) = 'add' AND depth = 0) OR (token = ',' AND in_list AND depth = 1)
            AS starts,
        sum((starts OR (token = ',' AND depth = 0))::INT) OVER (PARTITION BY msg_id ORDER BY n) AS part
    FROM marked
), definitions AS (
    SELECT msg_id, part,
        regexp_replace(string_agg(token, '' ORDER BY n) FILTER (NOT starts), '(?i)^\s*(column\b\s*)?', '')
            AS text,
        list(token ORDER BY n) FILTER (NOT starts AND regexp_matches(token, '\S')) AS words
    FROM cut GROUP BY msg_id, part HAVING bool_or(starts)
), fields AS (
    SELECT msg_id, part,
        regexp_extract(text,
            $$(?is)^(?:`((?:[^`]|``)*)`|(\S+))\s*(\w+)\s*(\((?:'[^']*'|[^)])*\))?((?:\s*(?:unsigned|zerofill)\b)*)$$,
            ['quoted', 'bare', 'word', 'bracket', 'sign']) AS f,
        list_filter(words, lambda word, i: i > 1 AND lower(words[i - 1]) = 'comment'
            AND word[1] IN ('''', '"'))[1] AS remark
    FROM definitions
    WHERE text <> '' AND NOT regexp_matches(text,
        '(?i)^(check|constraint|foreign|fulltext|index|key|partition|primary|spatial|unique)\b')
)
SELECT msg_id, (row_number() OVER (PARTITION BY msg_id ORDER BY part))::INTEGER AS item_no, db, tbl,
    lower(replace(f.quoted, '``', '`') || f.bare) AS column_name,
    lower(trim(f.word || f.bracket || regexp_replace(' ' || f.sign, '\s+', ' ', 'g'))) AS type_text,
    array_to_string(list_transform(
        regexp_extract_all(remark[2:-2], '(?s)\\.|' || repeat(remark[1], 2) || '|.'),
        lambda piece: CASE piece
            WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9)
            WHEN '\%' THEN piece WHEN '\_' THEN piece ELSE piece[-1] END), '') AS column_comment,
    place
FROM fields JOIN statements USING (msg_id)
