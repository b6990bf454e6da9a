-- uses: measured_stays
-- The statistics of the delays per site and period, at all four granularities.
WITH bucketed AS (
    SELECT *, date_trunc(period, dt_daterdv)::TIMESTAMP AS periode
    FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS period FROM measured_stays)
), described AS (
    SELECT period, site_uf, periode, delay, count(minutes) AS n, avg(minutes) AS mean, stddev_samp(minutes) AS std,
           median(minutes) AS median, list(minutes::DOUBLE ORDER BY minutes NULLS LAST) AS ascending
    FROM bucketed UNPIVOT INCLUDE NULLS (minutes FOR delay IN (COLUMNS('^d_')))
    GROUP BY ALL
), wide AS (
    PIVOT described
    ON delay IN ('d_entree_ioa', 'd_entree_med', 'd_entree_orient', 'd_entree_sortie', 'd_orient_sortie',
                 'd_decision_hospit_sortie', 'd_decision_rad_sortie')
    USING max(n) AS n, max(mean) AS mean, max(std) AS std, max(median) AS median,
          max(ascending[floor((n - 1) * 0.25 + 0.5)::BIGINT + 1]) AS q25,
          max(ascending[floor((n - 1) * 0.75 + 0.5)::BIGINT + 1]) AS q75
    GROUP BY period, site_uf, periode
), shares AS (
    SELECT period, site_uf, periode, avg(ioa_lt15::INT) AS pct_ioa_lt15, avg(med_lt60::INT) AS pct_med_lt60
    FROM bucketed
    GROUP BY ALL
)
SELECT w.*, pct_ioa_lt15, pct_med_lt60
FROM wide w JOIN shares s ON s.period = w.period AND s.periode = w.periode AND s.site_uf IS NOT DISTINCT FROM w.site_uf
