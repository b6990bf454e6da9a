-- uses: current_stays
SELECT site_uf, dt_daterdv::DATE::TIMESTAMP AS periode, count(*) AS n_open,
       count(*) - count(dt_hpioa) AS n_waiting_ioa, count(*) - count(dt_hpmed) AS n_waiting_med
FROM current_stays
WHERE dt_dhsortiesau IS NULL
GROUP BY ALL
