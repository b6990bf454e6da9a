-- uses: stay_table, stay_events
-- The stay table with each stay's age, triage level and diagnosis.
WITH texts AS (
    SELECT site_uf, ist,
           first(action_detail ORDER BY norec, action_detail) FILTER (action_code = 'AGERESU') AS age_text,
           first(action_detail ORDER BY norec, action_detail) FILTER (action_code = 'GRAV') AS level_text,
           first(action_detail ORDER BY norec DESC, action_detail DESC) FILTER (action_code = 'DIAGP') AS diagnosis_text
    FROM stay_events
    GROUP BY ALL
), numbered AS (
    SELECT *, [CASE WHEN length(digits) BETWEEN 1 AND 18 THEN digits::BIGINT END
               FOR digits IN [regexp_extract(age_text, '[0-9]+'), regexp_extract(level_text, '[0-9]+')]] AS numbers
    FROM texts
)
SELECT s.*, strftime(dt_daterdv, '%Y-%m') AS month, numbers[1] AS age, numbers[2] AS niv_tri,
       upper(regexp_replace(diagnosis_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS diagnosis
FROM stay_table s JOIN numbered n ON n.ist = s.ist AND n.site_uf IS NOT DISTINCT FROM s.site_uf
