-- uses: build_lines, build_matches, dim_care_units
SELECT build, ippdate_corr, action_detail AS uf_code, site_uf, type_uf, min(norec) AS first_norec
FROM build_lines JOIN build_matches USING (build, ippdate) LEFT JOIN dim_care_units ON uf = action_detail
WHERE action_code = 'UFACTE' AND ist IS NOT NULL
GROUP BY ALL
