-- uses: parse_rows, payload_times
SELECT * FROM (
    SELECT norec, libelle,
           CASE WHEN libelle IS NULL OR regexp_full_match(libelle, '[\t-\r\x85\pZ]*') THEN 'empty'
                WHEN dt IS NULL THEN 'bad_time'
                WHEN coalesce(action, '') = '' THEN 'no_action'
                WHEN NOT regexp_full_match(ippdate, '[0-9]+-[0-9]+') THEN 'bad_visit_key'
                WHEN upper(trim(action_code))
                     IN ('DATERDV', 'HPECIAO', 'HPECMED', 'HPECINF', 'HEURDECIS1', 'DHSORTIESAU')
                     AND time IS NULL THEN 'bad_milestone'
                WHEN count(*) OVER (PARTITION BY norec) > 1 THEN 'norec_conflict' END AS reason
    FROM (SELECT DISTINCT * FROM parse_rows) LEFT JOIN payload_times ON text = action_detail
)
WHERE reason IS NOT NULL
