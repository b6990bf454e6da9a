-- uses: present_stays
-- The count can only rise at an entry, so a day's peak lies at one of its entries or at midnight.
WITH stay_days AS (
    SELECT *, unnest(range(dt_daterdv::DATE::TIMESTAMP, gone, INTERVAL 1 DAY)) AS midnight FROM present_stays
), instants AS (
    SELECT DISTINCT site_uf, midnight, greatest(midnight, dt_daterdv) AS instant FROM stay_days
), census AS (
    SELECT i.site_uf, instant, count(*) AS present
    FROM instants i JOIN stay_days s
      ON s.site_uf IS NOT DISTINCT FROM i.site_uf AND s.midnight = i.midnight
     AND dt_daterdv <= instant AND instant < gone
    GROUP BY ALL
)
SELECT site_uf, instant::DATE AS date, max(present) AS peak_patients,
       first(instant ORDER BY present DESC, instant) AS peak_at
FROM census
GROUP BY ALL
