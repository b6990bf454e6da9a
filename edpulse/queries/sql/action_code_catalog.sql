-- uses: act_lines
SELECT action, action_code, count(*) AS n_lines,
       count(DISTINCT ippdate) AS n_visits, count(DISTINCT user_id) AS n_users,
       min(dt) AS first_dt, max(dt) AS last_dt,
       first(action_detail ORDER BY n_alike DESC, action_detail) FILTER (action_detail IS NOT NULL) AS top_detail
FROM (SELECT *, count(*) OVER (PARTITION BY action, action_code, action_detail) AS n_alike FROM act_lines)
GROUP BY ALL
