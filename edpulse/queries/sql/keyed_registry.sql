-- uses: registry_times
-- The registry rows with cleaned keys, the time by which they match and the time by which they are filed.
SELECT CASE WHEN length(r.ipp) < 9 THEN lpad(r.ipp, 9, '0') ELSE r.ipp END AS ipp, r.ippdate, r.ist, r.iep,
       matched.time AS dt_entree, filed.time AS filed_at
FROM (
    SELECT regexp_replace(COLUMNS(['ipp', 'ippdate']), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
           * EXCLUDE (ipp, ippdate)
    FROM stay_registry
) r
LEFT JOIN registry_times matched ON matched.text = date_entree || ' ' || heure_entree
LEFT JOIN registry_times filed ON filed.text = entree_date
