-- uses: located_moves, stay_table
-- Each move from one kind of place to the next, or to the exit.
SELECT m.site_uf, dt_dhsortiesau, category AS from_category, coalesce(next_category, 'EXIT') AS to_category,
       date_sub('minute', dt, coalesce(next_dt, dt_dhsortiesau)) AS minutes
FROM (
    SELECT *, lead(dt) OVER path AS next_dt, lead(category) OVER path AS next_category
    FROM (SELECT * REPLACE (coalesce(category, 'UNKNOWN') AS category) FROM located_moves)
    WINDOW path AS (PARTITION BY site_uf, ist ORDER BY dt, norec, box)
) m
JOIN stay_table s ON s.ist = m.ist AND s.site_uf IS NOT DISTINCT FROM m.site_uf
WHERE next_dt IS NOT NULL OR dt_dhsortiesau >= dt
