-- The current stays that entered in the reporting window.
SELECT DISTINCT * FROM stay_versions
WHERE dt_daterdv >= '2024-03-15' AND dt_daterdv < '2024-07-01'
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY site_uf, dt_daterdv, ist)
