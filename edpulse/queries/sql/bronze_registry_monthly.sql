-- uses: registry_times
SELECT strftime(time, '%Y-%m') AS month, r.* REPLACE (time AS entree_date)
FROM stay_registry r JOIN registry_times ON text = entree_date
