SELECT 'journal' AS table_name, 'norec' AS key_columns, count(*) AS n_rows,
       count(*) - count(DISTINCT row(norec)) AS n_duplicates, NULL::VARCHAR AS missing_columns
FROM journal
UNION ALL SELECT 'stay_registry', 'ipp,iep', count(*), count(*) - count(DISTINCT row(ipp, iep)), NULL FROM stay_registry
UNION ALL SELECT 'stay_registry', 'ipp,ippdate', count(*), count(*) - count(DISTINCT row(ipp, ippdate)), NULL
FROM stay_registry
UNION ALL SELECT 'care_units', 'uf', count(*), count(*) - count(DISTINCT row(uf)), NULL FROM care_units
UNION ALL SELECT 'box_map', 'site_uf,box', count(*), count(*) - count(DISTINCT row(site_uf, box)), NULL FROM box_map
UNION ALL SELECT 'user_roles', 'user_id', count(*), count(*) - count(DISTINCT row(user_id)), NULL FROM user_roles
UNION ALL SELECT 'stay_versions', 'site_uf,dt_daterdv,ist', count(*),
                 count(*) - count(DISTINCT row(site_uf, dt_daterdv, ist)), NULL
FROM stay_versions
UNION ALL SELECT 'stay_versions', 'site_uf,ippdate,dt_daterdv', count(*), NULL, 'ippdate' FROM stay_versions
