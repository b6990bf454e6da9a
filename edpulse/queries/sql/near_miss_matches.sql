-- uses: match_visits, keyed_registry
WITH lost AS (
    SELECT ipp, ippdate, dt_entree FROM match_visits WHERE dt_entree IS NOT NULL GROUP BY ALL HAVING count(ist) = 0
), nearest AS (
    SELECT v.ippdate, r.ist, date_sub('minute', v.dt_entree, r.dt_entree) AS minutes_off
    FROM lost v JOIN keyed_registry r USING (ipp)
    WHERE r.ist IS NOT NULL AND abs(minutes_off) <= 60
    QUALIFY row_number() OVER (PARTITION BY v.ippdate ORDER BY abs(minutes_off), r.dt_entree, r.ist) = 1
)
SELECT ippdate, dt_entree, ist, minutes_off FROM lost LEFT JOIN nearest USING (ippdate)
