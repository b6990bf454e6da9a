-- uses: current_stays
SELECT site_uf, date_trunc('hour', dt_daterdv) AS periode, count(DISTINCT ist) AS n_entries
FROM current_stays
GROUP BY ALL
