-- uses: stay_events, dim_boxes
-- The distinct location events, each with the category of its place.
SELECT e.site_uf, ist, norec, dt, action_detail AS box, max(category) AS category
FROM stay_events e LEFT JOIN dim_boxes b ON b.site_uf = e.site_uf AND b.box = action_detail
WHERE action_code = 'EVT_LOC'
GROUP BY ALL
