-- uses: box_intervals, hourly_capacity
WITH spans AS (
    SELECT site_uf, box,
           [least(epoch_us(timezone('Europe/Paris', wall)),
                  epoch_us(timezone('Europe/Paris', wall - INTERVAL 1 HOUR)) + 3600000000)
            FOR wall IN [dt_start, dt_end]] AS micros
    FROM box_intervals
), ticks AS (
    SELECT *, unnest(CASE WHEN micros[2] < micros[1] THEN [NULL]
                          ELSE generate_series(micros[1], micros[2], 3600000000) END) AS tick
    FROM spans
), occupied AS (
    SELECT site_uf, wall::DATE AS date, hour(wall)::INT AS hour_int, count(DISTINCT box) AS occupied_boxes
    FROM (SELECT *, timezone('Europe/Paris', make_timestamptz(tick)) AS wall FROM ticks)
    GROUP BY ALL
)
SELECT o.*, coalesce(c.capacity, 0) AS capacity, coalesce(occupied_boxes / c.capacity, 0) AS taux_occupation
FROM occupied o LEFT JOIN hourly_capacity c USING (site_uf, hour_int)
