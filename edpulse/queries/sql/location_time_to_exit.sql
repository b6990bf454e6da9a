-- uses: place_moves
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT site_uf, from_category, to_category, count(*) AS n, avg(minutes) AS minutes
    FROM place_moves
    WHERE dt_dhsortiesau IS NOT NULL
    GROUP BY ALL
), outlook AS (
    SELECT 1 AS horizon, site_uf, from_category AS category, sum(n)::BIGINT AS n_moves,
           sum(n * minutes) / sum(n) AS expected_minutes
    FROM edges
    GROUP BY ALL
    UNION ALL
    SELECT reached + 1, e.site_uf, from_category, sum(n)::BIGINT,
           sum(n * (minutes + coalesce(expected_minutes, 0))) / sum(n)
    FROM (SELECT *, (SELECT max(horizon) FROM outlook) AS reached FROM edges) e
    LEFT JOIN outlook o ON o.site_uf IS NOT DISTINCT FROM e.site_uf AND o.category = to_category
    WHERE reached < 30
    GROUP BY reached, e.site_uf, from_category
)
SELECT * EXCLUDE (horizon) FROM outlook WHERE horizon = 30
