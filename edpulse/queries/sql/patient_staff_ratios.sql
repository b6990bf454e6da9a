-- uses: journal_stays AS current_stays, journal_export_time AS export_time, hourly_presence, hourly_staff
SELECT *, n_patients / nullif(n_med, 0) AS patients_per_med, n_patients / nullif(n_inf, 0) AS patients_per_inf,
       n_med / n_patients * 10 AS med_per_10_patients, n_inf / n_patients * 10 AS inf_per_10_patients
FROM (
    SELECT site_uf, date, hour_int, n_patients, coalesce(n_med, 0) AS n_med, coalesce(n_inf, 0) AS n_inf
    FROM hourly_presence LEFT JOIN hourly_staff USING (site_uf, date, hour_int)
)
