-- uses: latest_monthly_stays AS current_stays, journal_export_time AS export_time
-- uses: measured_stays, gold_entries, gold_delays, gold_quality, gold_crowding
WITH published (table_name, site_uf, date, summed) AS (
    SELECT 'silver_stay_delays', site_uf, dt_daterdv::DATE, d_entree_sortie::DOUBLE FROM measured_stays
    UNION ALL SELECT 'gold_entries', site_uf, periode::DATE, n_entries FROM gold_entries
    UNION ALL SELECT 'gold_delays', site_uf, periode::DATE, d_entree_med_median FROM gold_delays
    UNION ALL SELECT 'gold_quality', site_uf, periode::DATE, pct_no_dp FROM gold_quality
    UNION ALL SELECT 'gold_edor_hourly', site_uf, date, edor FROM gold_crowding
)
SELECT table_name, site_uf, date, count(*) AS n_rows, coalesce(sum(summed), 0) AS total FROM published GROUP BY ALL
