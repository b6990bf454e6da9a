-- uses: stay_attributes
SELECT site_uf, month, count(*) AS n_stays, count(*) FILTER (is_hospit) AS n_admitted, sum(rate) AS expected,
       n_admitted / nullif(expected, 0) AS ratio
FROM (
    SELECT *, avg(is_hospit::INT) OVER (
        PARTITION BY niv_tri,
                     CASE WHEN age < 18 THEN 'child' WHEN age < 75 THEN 'adult' WHEN age >= 75 THEN 'elderly' END
    ) AS rate
    FROM stay_attributes
    WHERE dt_dhsortiesau IS NOT NULL AND is_hospit IS NOT NULL
)
GROUP BY site_uf, month
