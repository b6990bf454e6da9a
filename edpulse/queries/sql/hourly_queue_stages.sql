-- uses: present_stays
WITH staged AS (
    SELECT *, CASE WHEN dt_hdecis <= at_hour AND is_hospit THEN 4 WHEN dt_hdecis <= at_hour THEN 5
                   WHEN dt_hpmed <= at_hour THEN 3 WHEN dt_hpioa <= at_hour THEN 2 ELSE 1 END AS stage
    FROM (SELECT *, unnest(range(date_trunc('hour', dt_daterdv), gone, INTERVAL 1 HOUR)) AS at_hour FROM present_stays)
    WHERE at_hour >= dt_daterdv
)
SELECT site_uf, at_hour, count(*) FILTER (stage = 1) AS n_waiting_ioa, count(*) FILTER (stage = 2) AS n_waiting_med,
       count(*) FILTER (stage = 3) AS n_in_care, count(*) FILTER (stage = 4) AS n_boarding,
       count(*) FILTER (stage = 5) AS n_leaving
FROM staged
GROUP BY ALL
