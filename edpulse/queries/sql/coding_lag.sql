-- uses: stay_table, stay_events
WITH codings AS (
    SELECT s.site_uf, s.ist, code, dt_daterdv, dt_dhsortiesau, min(e.dt) AS coded_at
    FROM (SELECT *, unnest(['DIAGP', 'CCMU']) AS code FROM stay_table WHERE dt_dhsortiesau IS NOT NULL) s
    LEFT JOIN stay_events e ON e.ist = s.ist AND e.site_uf IS NOT DISTINCT FROM s.site_uf AND e.action_code = code
    GROUP BY ALL
), instants AS (
    SELECT *, [least(epoch_us(timezone('Europe/Paris', wall)),
                     epoch_us(timezone('Europe/Paris', wall - INTERVAL 1 HOUR)) + 3600000000)
               FOR wall IN [dt_dhsortiesau, coded_at]] AS micros
    FROM codings
), lags AS (
    SELECT site_uf, strftime(dt_daterdv, '%Y-%m') AS month, code, (micros[2] - micros[1]) // 60000000 AS lag,
           CASE WHEN coded_at IS NOT NULL THEN greatest(date_diff('month', dt_daterdv, coded_at), 0) END AS ahead
    FROM instants
)
SELECT site_uf, month, code, count(*) AS n_stays, count(lag) AS n_coded, count(*) FILTER (lag > 0) AS n_after_exit,
       median(lag)::DOUBLE AS median_minutes,
       list(lag ORDER BY lag NULLS LAST)[ceil(99 * count(lag) / 100)::BIGINT] AS p99_minutes, max(lag) AS max_minutes,
       count(*) FILTER (ahead = 1) AS n_next_month, count(*) FILTER (ahead > 1) AS n_later,
       max(ahead)::INT AS max_lookahead
FROM lags
GROUP BY site_uf, month, code
