-- uses: build_units
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY build, ippdate_corr ORDER BY first_norec, uf_code, site_uf NULLS LAST, type_uf NULLS LAST
    ) AS place
    FROM build_units
)
SELECT build, ippdate_corr, strategy, uf_code, site_uf, type_uf
FROM (SELECT *, unnest(['first', 'last', 'SAU', 'UHCD', 'PSY', 'UGA']) AS strategy FROM placed)
QUALIFY row_number() OVER (
    PARTITION BY build, ippdate_corr, strategy
    ORDER BY CASE strategy WHEN 'first' THEN place WHEN 'last' THEN -place WHEN type_uf THEN 0 ELSE place END, place
) = 1
