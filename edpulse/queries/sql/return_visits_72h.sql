-- uses: stay_table, match_visits
WITH stays AS (
    SELECT * FROM stay_table JOIN (SELECT ist, min(ipp) AS ipp FROM match_visits GROUP BY ist) USING (ist)
)
SELECT s.site_uf, s.ist, s.ipp, s.dt_dhsortiesau, first(r.ist ORDER BY r.dt_daterdv, r.ist) AS return_ist,
       date_sub('minute', s.dt_dhsortiesau, min(r.dt_daterdv)) AS minutes_to_return
FROM stays s LEFT JOIN stays r
  ON r.ipp = s.ipp AND r.ist <> s.ist
 AND r.dt_daterdv > s.dt_dhsortiesau AND r.dt_daterdv <= s.dt_dhsortiesau + INTERVAL 72 HOURS
WHERE s.dt_dhsortiesau IS NOT NULL
GROUP BY s.site_uf, s.ist, s.ipp, s.dt_dhsortiesau
