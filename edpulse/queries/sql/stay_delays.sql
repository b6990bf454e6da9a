-- uses: measured_stays
SELECT site_uf, ist, dt_daterdv, mode_sortie, is_hospit, COLUMNS('^d_'), ioa_lt15, med_lt60 FROM measured_stays
