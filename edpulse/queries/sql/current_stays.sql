SELECT DISTINCT * FROM stay_versions
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY site_uf, dt_daterdv, ist)
