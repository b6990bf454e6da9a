-- uses: stay_attributes
SELECT site_uf, dt_daterdv::DATE::TIMESTAMP AS periode, age, count(*) AS n FROM stay_attributes GROUP BY ALL
