-- uses: stay_events
SELECT site_uf, dt::DATE AS date, hour(dt)::INT AS hour_int,
       count(DISTINCT user_id) FILTER (user_role = 'MED') AS n_med,
       count(DISTINCT user_id) FILTER (user_role = 'INF') AS n_inf
FROM stay_events JOIN user_roles USING (user_id)
WHERE user_role IS NOT NULL
GROUP BY ALL
