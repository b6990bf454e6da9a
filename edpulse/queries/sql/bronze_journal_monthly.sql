-- uses: parse_rows
-- DuckDB's upper maps one character to one, whereas Unicode upper-cases the sharp s to two.
SELECT strftime(dt, '%Y-%m') AS month, norec, dt,
       upper(replace(trim(COLUMNS(['user_id', 'post_id', 'action'])), 'ß', 'ss')),
       ippdate, ipp, visit_id, upper(replace(trim(action_code), 'ß', 'ss')) AS action_code, action_detail, etat
FROM (SELECT DISTINCT * FROM parse_rows)
WHERE dt IS NOT NULL
