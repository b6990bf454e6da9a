-- uses: located_moves
SELECT site_uf, ist, dt AS dt_last_loc, box AS box_last, category AS category_last
FROM located_moves
QUALIFY row_number() OVER (PARTITION BY site_uf, ist ORDER BY dt DESC, norec DESC, box DESC) = 1
