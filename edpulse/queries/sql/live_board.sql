-- uses: stay_attributes, last_location, journal_export_time
SELECT s.site_uf, s.ist, dt_daterdv, date_sub('minute', dt_daterdv, as_of) AS minutes_present,
       CASE WHEN dt_hdecis IS NOT NULL THEN 'decided' WHEN dt_hpmed IS NOT NULL THEN 'in_care'
            WHEN dt_hpioa IS NOT NULL THEN 'waiting_med' ELSE 'waiting_ioa' END AS stage,
       niv_tri, box_last, category_last
FROM (SELECT *, (SELECT as_of FROM journal_export_time) AS as_of FROM stay_attributes) s
LEFT JOIN last_location l ON l.ist = s.ist AND l.site_uf IS NOT DISTINCT FROM s.site_uf
WHERE dt_dhsortiesau IS NULL AND dt_daterdv BETWEEN as_of - INTERVAL 72 HOURS AND as_of
