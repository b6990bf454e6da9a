-- uses: located_moves, dim_boxes, stay_table
WITH sequenced AS (
    SELECT *, lead(dt) OVER (PARTITION BY ist ORDER BY dt, norec, box, site_uf) AS next_dt
    FROM located_moves SEMI JOIN (SELECT * FROM dim_boxes WHERE category IN ('BOX_CS', 'SAUV')) USING (site_uf, box)
)
SELECT site_uf, ist, box, norec, dt AS dt_start, coalesce(next_dt, dt_dhsortiesau) AS dt_end
FROM sequenced JOIN stay_table USING (site_uf, ist)
WHERE dt_end IS NOT NULL
