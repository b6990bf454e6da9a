-- uses: measured_stays
SELECT site_uf, dt_daterdv::DATE::TIMESTAMP AS periode, avg(is_hospit::INT) AS taux_hospit
FROM measured_stays
WHERE dt_dhsortiesau IS NOT NULL
GROUP BY ALL
