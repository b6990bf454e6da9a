-- uses: build_lines, build_matches, build_picks
SELECT build, norec, dt, user_id, ippdate, action_code, action_detail, ist, ippdate_corr, uf_code, site_uf, type_uf
FROM build_lines
JOIN build_matches USING (build, ippdate)
LEFT JOIN (SELECT * FROM build_picks WHERE strategy = 'SAU') USING (build, ippdate_corr)
WHERE ist IS NOT NULL
