-- uses: stay_events
SELECT site_uf, dt::DATE AS date, hour(dt)::INT AS hour_int,
       count(*) FILTER (user_role = 'MED') AS n_med, count(*) FILTER (user_role = 'INF') AS n_inf
FROM stay_events JOIN (SELECT DISTINCT * FROM user_roles) USING (user_id)
WHERE user_role IS NOT NULL AND action_code IN ('HPECIAO', 'HPECMED', 'HPECINF', 'HEURDECIS1', 'EVT_LOC')
GROUP BY ALL
