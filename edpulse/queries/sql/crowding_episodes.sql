-- uses: gold_crowding
WITH breaks AS (
    SELECT *, hour <> lag(hour) OVER (PARTITION BY site_uf ORDER BY hour) + INTERVAL 1 HOUR AS after_break
    FROM (SELECT *, date + to_hours(hour_int) AS hour FROM gold_crowding WHERE edor > 1)
)
SELECT site_uf, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours, max(edor) AS peak_edor,
       sum(n_patients - capacity)::BIGINT AS excess_patient_hours
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY site_uf ORDER BY hour) AS episode FROM breaks)
GROUP BY site_uf, episode
