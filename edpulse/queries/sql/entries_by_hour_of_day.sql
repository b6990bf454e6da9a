-- uses: current_stays
SELECT site_uf, hour(dt_daterdv)::INT AS hour_int, count(DISTINCT ist) AS n_entries FROM current_stays GROUP BY ALL
