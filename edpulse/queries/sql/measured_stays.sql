-- uses: current_stays
-- The stays with their outcome and delays. Going by way of the hour before gives a repeated time its earlier instant.
WITH instants AS (
    SELECT *, lower(mode_sortie_raw) AS mode_sortie,
           [least(epoch_us(timezone('Europe/Paris', wall)),
                  epoch_us(timezone('Europe/Paris', wall - INTERVAL 1 HOUR)) + 3600000000)
            FOR wall IN [dt_daterdv, dt_hpioa, dt_hpmed, dt_hdecis, dt_dhsortiesau]] AS micros
    FROM current_stays
)
SELECT * EXCLUDE (micros),
       CASE WHEN contains(mode_sortie, 'hos') THEN true
            WHEN regexp_matches(mode_sortie, 'dom|sans|transf') THEN false END AS is_hospit,
       (micros[2] - micros[1]) // 60000000 AS d_entree_ioa,
       (micros[3] - micros[1]) // 60000000 AS d_entree_med,
       (micros[4] - micros[1]) // 60000000 AS d_entree_orient,
       (micros[5] - micros[1]) // 60000000 AS d_entree_sortie,
       (micros[5] - micros[4]) // 60000000 AS d_orient_sortie,
       CASE WHEN is_hospit THEN d_orient_sortie END AS d_decision_hospit_sortie,
       CASE WHEN NOT is_hospit THEN d_orient_sortie END AS d_decision_rad_sortie,
       d_entree_ioa < 15 AS ioa_lt15,
       d_entree_med < 60 AS med_lt60
FROM instants
