-- uses: build_events, payload_times
SELECT build, site_uf, ist,
       min(time) FILTER (action_code = 'DATERDV') AS dt_daterdv,
       min(time) FILTER (action_code = 'HPECIAO') AS dt_hpioa,
       min(time) FILTER (action_code = 'HPECMED') AS dt_hpmed,
       min(time) FILTER (action_code = 'HPECINF') AS dt_hpecinf,
       min(time) FILTER (action_code = 'HEURDECIS1') AS dt_hdecis,
       min(time) FILTER (action_code = 'DHSORTIESAU') AS dt_dhsortiesau,
       count(*) FILTER (action_code = 'DHSORTIESAU') > 0 AS is_finish,
       count(*) FILTER (action_code = 'DIAGP') > 0 AS has_dp,
       count(*) FILTER (action_code = 'CCMU') > 0 AS has_ccmu,
       first(action_detail ORDER BY norec, action_detail)
           FILTER (action_code IN ('MODEDESORTIE', 'REALSORTIE')) AS mode_sortie_raw
FROM build_events LEFT JOIN payload_times ON text = action_detail
GROUP BY ALL
