-- uses: box_intervals
WITH held AS (SELECT * FROM box_intervals WHERE dt_end > dt_start)
SELECT site_uf, box, dt_start::DATE AS date, count(*) AS n_intervals, count(*) FILTER (clash) AS n_double_booked
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM held b
        WHERE b.site_uf = a.site_uf AND b.box = a.box AND b.ist <> a.ist
          AND b.dt_start < a.dt_end AND b.dt_end > a.dt_start
    ) AS clash
    FROM held a
)
GROUP BY ALL
