-- uses: current_stays
SELECT period, site_uf, date_trunc(period, dt_daterdv)::TIMESTAMP AS periode,
       avg((NOT has_dp)::INT) AS pct_no_dp, avg((NOT has_ccmu)::INT) AS pct_no_ccmu
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM current_stays WHERE is_finish)
GROUP BY ALL
