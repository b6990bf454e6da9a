-- uses: current_stays
SELECT row_number() OVER (ORDER BY site_uf, periode) AS position, *
FROM (
    SELECT site_uf, date_trunc('week', dt_daterdv)::TIMESTAMP AS periode, count(DISTINCT ist) AS n_entries,
           avg((NOT has_dp)::INT) FILTER (is_finish) AS pct_no_dp,
           avg((NOT has_ccmu)::INT) FILTER (is_finish) AS pct_no_ccmu
    FROM current_stays
    WHERE site_uf IN ('SITE_001', 'SITE_003') AND dt_daterdv >= '2024-03-15 12:00:00' AND dt_daterdv < '2024-06-01'
    GROUP BY ALL
)
