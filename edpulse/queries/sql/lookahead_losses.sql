-- uses: journal_stays, monthly_stays
WITH latest AS (
    SELECT * FROM monthly_stays QUALIFY journal_partition = max(journal_partition) OVER (PARTITION BY site_uf, ist)
)
SELECT f.site_uf, f.ist, f.dt_daterdv, if(m.ist IS NULL, 'missing', 'changed') AS status,
       CASE WHEN m.ist IS NOT NULL THEN concat_ws(',',
           if(f.dt_daterdv IS DISTINCT FROM m.dt_daterdv, 'dt_daterdv', NULL),
           if(f.dt_dhsortiesau IS DISTINCT FROM m.dt_dhsortiesau, 'dt_dhsortiesau', NULL),
           if(f.dt_hdecis IS DISTINCT FROM m.dt_hdecis, 'dt_hdecis', NULL),
           if(f.dt_hpecinf IS DISTINCT FROM m.dt_hpecinf, 'dt_hpecinf', NULL),
           if(f.dt_hpioa IS DISTINCT FROM m.dt_hpioa, 'dt_hpioa', NULL),
           if(f.dt_hpmed IS DISTINCT FROM m.dt_hpmed, 'dt_hpmed', NULL),
           if(f.has_ccmu <> m.has_ccmu, 'has_ccmu', NULL),
           if(f.has_dp <> m.has_dp, 'has_dp', NULL),
           if(f.is_finish <> m.is_finish, 'is_finish', NULL),
           if(f.mode_sortie_raw IS DISTINCT FROM m.mode_sortie_raw, 'mode_sortie_raw', NULL)
       ) END AS changed_columns
FROM journal_stays f LEFT JOIN latest m ON m.ist = f.ist AND m.site_uf IS NOT DISTINCT FROM f.site_uf
WHERE changed_columns IS DISTINCT FROM ''
