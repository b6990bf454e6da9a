-- uses: stay_events, dim_care_units, dim_boxes
WITH gaps AS (
    SELECT 'unit' AS kind, NULL::VARCHAR AS site_uf, action_detail AS value,
           EXISTS (FROM dim_care_units WHERE uf = action_detail) AS is_listed, norec, ist, dt
    FROM stay_events
    WHERE action_code = 'UFACTE'
      AND NOT EXISTS (FROM dim_care_units u WHERE uf = action_detail AND u.site_uf IS NOT NULL)
    UNION ALL
    SELECT 'box', site_uf, action_detail,
           EXISTS (FROM dim_boxes b WHERE b.site_uf = e.site_uf AND box = action_detail), norec, ist, dt
    FROM stay_events e
    WHERE action_code = 'EVT_LOC' AND site_uf IS NOT NULL
      AND NOT EXISTS (FROM dim_boxes b WHERE b.site_uf = e.site_uf AND box = action_detail AND category IS NOT NULL)
    UNION ALL
    SELECT 'account', NULL, user_id, EXISTS (FROM user_roles r WHERE r.user_id = e.user_id), norec, ist, dt
    FROM stay_events e
    WHERE NOT EXISTS (FROM user_roles r WHERE r.user_id = e.user_id AND user_role IS NOT NULL)
)
SELECT kind, site_uf, value, is_listed, count(DISTINCT norec) AS n_records, count(DISTINCT ist) AS n_stays,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM gaps
GROUP BY ALL
