-- uses: measured_stays, gold_crowding
WITH days AS (
    SELECT site_uf, dt_daterdv::DATE AS date, count(DISTINCT ist) AS n_entries,
           median(d_entree_med) AS median_wait, median(d_entree_sortie) AS median_stay,
           avg(ioa_lt15::INT) AS pct_ioa_lt15,
           avg(is_hospit::INT) FILTER (dt_dhsortiesau IS NOT NULL) AS taux_hospit,
           avg((NOT has_dp)::INT) FILTER (is_finish) AS pct_no_dp,
           count(*) - count(dt_dhsortiesau) AS n_open
    FROM measured_stays
    GROUP BY ALL
), loads AS (
    SELECT site_uf, date, sum(n_patients)::BIGINT AS patient_hours, max(edor) AS peak_edor
    FROM gold_crowding
    GROUP BY ALL
)
SELECT d.*, patient_hours, peak_edor
FROM days d LEFT JOIN loads l ON l.date = d.date AND l.site_uf IS NOT DISTINCT FROM d.site_uf
