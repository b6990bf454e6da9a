-- uses: bronze_journal_monthly
SELECT month, count(*) AS n_lines, count(*) FILTER (lateness > 60) AS n_over_hour,
       count(*) FILTER (lateness > 1440) AS n_over_day, count(*) FILTER (lateness > 89280) AS n_over_62_days,
       max(lateness) AS max_minutes
FROM (
    SELECT month, greatest(0, date_sub('minute', dt, max(dt) OVER earlier)) AS lateness
    FROM bronze_journal_monthly
    WINDOW earlier AS (ORDER BY norec RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
)
GROUP BY ALL
