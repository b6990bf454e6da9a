-- uses: journal_stays AS current_stays, measured_stays, stay_attributes
SELECT a.site_uf, month, niv_tri, count(*) AS n_stays, count(d_entree_med) AS n_seen,
       median(d_entree_med) AS median_wait,
       list(d_entree_med ORDER BY d_entree_med NULLS LAST)[(9 * (n_seen - 1) + 5) // 10 + 1] AS p90_wait,
       avg(med_lt60::INT) AS pct_med_lt60
FROM stay_attributes a JOIN measured_stays m ON m.ist = a.ist AND m.site_uf IS NOT DISTINCT FROM a.site_uf
GROUP BY a.site_uf, month, niv_tri
