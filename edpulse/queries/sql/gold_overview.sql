-- uses: gold_crowding, gold_entries, gold_delays, gold_quality
-- The four gold tables side by side, hour by hour.
SELECT c.*, n_entries, d_entree_med_median, pct_ioa_lt15, pct_no_dp, pct_no_ccmu
FROM gold_crowding c
LEFT JOIN gold_entries e ON e.site_uf IS NOT DISTINCT FROM c.site_uf AND e.periode = c.date + to_hours(c.hour_int)
LEFT JOIN gold_delays d ON d.site_uf IS NOT DISTINCT FROM c.site_uf AND d.periode = c.date + to_hours(c.hour_int)
LEFT JOIN gold_quality q ON q.site_uf IS NOT DISTINCT FROM c.site_uf AND q.periode = c.date
