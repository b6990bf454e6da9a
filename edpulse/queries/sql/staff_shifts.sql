-- uses: bronze_journal_monthly
WITH gaps AS (
    SELECT *, dt > lag(dt) OVER (PARTITION BY user_id ORDER BY dt) + INTERVAL 240 MINUTES AS after_gap
    FROM bronze_journal_monthly
    WHERE user_id <> ''
)
SELECT user_id, min(dt) AS shift_start, max(dt) AS shift_end, count(*) AS n_lines, count(DISTINCT ippdate) AS n_visits
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY dt) AS shift FROM gaps)
GROUP BY user_id, shift
