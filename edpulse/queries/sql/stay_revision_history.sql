SELECT ist, (row_number() OVER history)::INT AS version, site_uf, dt_daterdv, ingested_at,
       lead(ingested_at) OVER history AS valid_to,
       CASE WHEN version > 1 THEN list_sum([
           (pair[1] IS DISTINCT FROM pair[2])::INT FOR pair IN list_zip(content, lag(content) OVER history)
       ])::INT END AS n_changed,
       valid_to IS NOT NULL AND ingested_at = max(ingested_at) OVER (PARTITION BY site_uf, dt_daterdv, ist) AS is_stale
FROM (
    SELECT DISTINCT *, [site_uf, dt_daterdv::TEXT, dt_hpioa::TEXT, dt_hpmed::TEXT, dt_hpecinf::TEXT, dt_hdecis::TEXT,
                        dt_dhsortiesau::TEXT, is_finish::TEXT, has_dp::TEXT, has_ccmu::TEXT, mode_sortie_raw] AS content
    FROM stay_versions
)
WINDOW history AS (PARTITION BY ist ORDER BY ingested_at, site_uf NULLS FIRST)
