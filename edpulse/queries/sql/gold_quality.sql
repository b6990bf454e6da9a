-- uses: current_stays
SELECT site_uf, dt_daterdv::DATE::TIMESTAMP AS periode,
       avg((NOT has_dp)::INT) AS pct_no_dp, avg((NOT has_ccmu)::INT) AS pct_no_ccmu
FROM current_stays
WHERE is_finish
GROUP BY ALL
