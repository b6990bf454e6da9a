-- uses: build_lines, build_registry, payload_times
WITH first_entries AS (
    SELECT build, CASE WHEN length(ipp) < 9 THEN lpad(ipp, 9, '0') ELSE ipp END AS ipp, ippdate,
           first(action_detail ORDER BY norec, action_detail) AS payload
    FROM build_lines
    WHERE action_code = 'DATERDV' AND ippdate IS NOT NULL
    GROUP BY ALL
), visits AS (
    SELECT build, ipp, ippdate, date_trunc('minute', time) AS dt_entree
    FROM first_entries LEFT JOIN (SELECT * FROM payload_times WHERE is_compact) ON text = payload
)
SELECT v.build, v.ipp, v.ippdate,
       CASE WHEN regexp_full_match(split_part(v.ippdate, '-', 2), '[0-9]{1,18}')
            THEN split_part(v.ippdate, '-', 2)::BIGINT END AS visit_idx,
       v.dt_entree, r.ippdate AS ippdate_m,
       CASE WHEN regexp_full_match(split_part(r.ippdate, '-', 2), '[0-9]{1,18}')
            THEN split_part(r.ippdate, '-', 2)::BIGINT END AS visit_idx_m,
       r.ist, coalesce(r.ippdate, v.ippdate) AS ippdate_corr, r.ippdate <> v.ippdate AS is_different
FROM visits v LEFT JOIN build_registry r ON r.build = v.build AND r.ipp = v.ipp AND r.dt_entree = v.dt_entree
