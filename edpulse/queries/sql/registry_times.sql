-- The registry's time texts that can be read.
SELECT text, try_strptime(text, '%d/%m/%Y %H:%M') AS time
FROM (SELECT entree_date AS text FROM stay_registry UNION SELECT date_entree || ' ' || heure_entree FROM stay_registry)
WHERE regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') AND year(time) > 0
