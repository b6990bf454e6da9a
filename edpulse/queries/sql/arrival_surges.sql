-- uses: current_stays
WITH calendar AS (
    SELECT site_uf, unnest(generate_series(min(dt_daterdv)::DATE, max(dt_daterdv)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM current_stays
    GROUP BY site_uf
), daily AS (
    SELECT c.site_uf, date, count(DISTINCT ist) AS n_entries
    FROM calendar c LEFT JOIN current_stays s ON s.site_uf IS NOT DISTINCT FROM c.site_uf AND dt_daterdv::DATE = date
    GROUP BY ALL
)
SELECT *,
       CASE WHEN row_number() OVER days > 6 THEN avg(n_entries) OVER (days ROWS 6 PRECEDING) END AS mean_7d,
       CASE WHEN row_number() OVER days > 28
            THEN avg(n_entries) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS baseline_28d,
       n_entries > 2 * baseline_28d AS is_surge
FROM daily
WINDOW days AS (PARTITION BY site_uf ORDER BY date)
