-- uses: current_stays, export_time
WITH spans AS (
    SELECT site_uf, dt_dhsortiesau,
           [least(epoch_us(timezone('Europe/Paris', wall)),
                  epoch_us(timezone('Europe/Paris', wall - INTERVAL 1 HOUR)) + 3600000000)
            FOR wall IN [dt_daterdv, coalesce(dt_dhsortiesau, as_of)]] AS micros
    FROM (SELECT *, (SELECT as_of FROM export_time) AS as_of FROM current_stays)
), ticks AS (
    SELECT *, unnest(generate_series(
        micros[1], least(greatest(micros[1], micros[2]), micros[1] + 72 * 3600000000), 3600000000
    )) AS tick
    FROM spans
)
SELECT site_uf, wall::DATE AS date, hour(wall)::INT AS hour_int,
       count(*) AS n_patients, count(dt_dhsortiesau) AS n_closed
FROM (SELECT *, timezone('Europe/Paris', make_timestamptz(tick)) AS wall FROM ticks)
GROUP BY ALL
