-- uses: current_stays
SELECT site_uf, dt_daterdv::DATE::TIMESTAMP AS periode, count(*) AS n_exited, count(*) - count(dt_hpmed) AS n_unseen,
       n_unseen / n_exited AS pct_unseen
FROM current_stays
WHERE dt_dhsortiesau IS NOT NULL
GROUP BY site_uf, periode
