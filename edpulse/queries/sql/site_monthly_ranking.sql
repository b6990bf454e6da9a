-- uses: measured_stays
WITH seen AS (
    SELECT site_uf, date_trunc('month', dt_daterdv) AS first_day, med_lt60::INT AS in_time
    FROM measured_stays
    WHERE site_uf IS NOT NULL AND med_lt60 IS NOT NULL
), sites AS (
    SELECT site_uf, first_day, count(*) AS n_stays, sum(in_time) / count(*) AS pct FROM seen GROUP BY ALL
)
SELECT site_uf, strftime(first_day, '%Y-%m') AS month, n_stays, pct AS pct_med_lt60,
       (SELECT avg(in_time) FROM seen WHERE seen.first_day = s.first_day) AS network_pct,
       (SELECT 1 + count(*) FROM sites o WHERE o.first_day = s.first_day AND o.pct > s.pct)::INT AS site_rank,
       (SELECT pct FROM sites o
        WHERE o.site_uf = s.site_uf AND o.first_day + INTERVAL 1 MONTH = s.first_day) AS previous_pct
FROM sites s
