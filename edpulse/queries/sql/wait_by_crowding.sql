-- uses: measured_stays, gold_crowding
SELECT s.site_uf,
       CASE WHEN edor <= 0.5 THEN 'low' WHEN edor <= 1 THEN 'busy'
            WHEN edor <= 2 THEN 'crowded' ELSE 'severe' END AS band,
       count(*) AS n_stays, avg(d_entree_med) AS mean_wait, median(d_entree_med) AS median_wait,
       avg(med_lt60::INT) AS pct_med_lt60
FROM measured_stays s
JOIN gold_crowding c ON c.site_uf = s.site_uf AND c.date = dt_daterdv::DATE AND c.hour_int = hour(dt_daterdv)
WHERE d_entree_med IS NOT NULL AND capacity > 0
GROUP BY ALL
