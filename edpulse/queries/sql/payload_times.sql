-- uses: parse_rows
-- The payloads that can be read as times.
SELECT text, regexp_full_match(text, '[0-9]{14}') AS is_compact,
       CASE WHEN is_compact THEN try_strptime(text, '%Y%m%d%H%M%S')
            ELSE try_strptime(text, '%d/%m/%Y %H:%M') END AS time
FROM (SELECT DISTINCT action_detail AS text FROM parse_rows)
WHERE regexp_full_match(text, '[0-9]{14}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') AND year(time) > 0
