-- uses: current_stays
SELECT site_uf, strftime(dt_daterdv, '%Y-%m') AS month, count(*) AS n_stays,
       count(*) FILTER (before_entry) AS n_before_entry, count(*) FILTER (med_first) AS n_med_before_ioa,
       count(*) FILTER (exit_first) AS n_exit_before_decision, count(*) FILTER (too_long) AS n_over_72h,
       count(*) FILTER (unreadable) AS n_exit_unreadable,
       count(*) FILTER (before_entry OR med_first OR exit_first OR too_long OR unreadable) AS n_faulty
FROM (
    SELECT *, dt_daterdv > dt_hpioa OR dt_daterdv > dt_hpmed OR dt_daterdv > dt_hpecinf
              OR dt_daterdv > dt_hdecis OR dt_daterdv > dt_dhsortiesau AS before_entry,
           dt_hpmed < dt_hpioa AS med_first, dt_dhsortiesau < dt_hdecis AS exit_first,
           dt_dhsortiesau > dt_daterdv + INTERVAL 72 HOURS AS too_long,
           is_finish AND dt_dhsortiesau IS NULL AS unreadable
    FROM current_stays
)
GROUP BY ALL
