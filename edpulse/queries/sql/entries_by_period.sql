-- uses: current_stays
SELECT period, site_uf, date_trunc(period, dt_daterdv)::TIMESTAMP AS periode, count(DISTINCT ist) AS n_entries
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM current_stays)
GROUP BY ALL
