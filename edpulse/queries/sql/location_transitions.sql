-- uses: place_moves
SELECT site_uf, from_category, to_category, count(*) AS n_moves, avg(minutes) AS mean_minutes
FROM place_moves
GROUP BY ALL
