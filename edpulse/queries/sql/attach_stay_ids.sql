-- uses: bronze_journal_monthly, match_visits
SELECT norec, dt, ippdate, action_code, ist, ippdate_corr, is_different
FROM bronze_journal_monthly LEFT JOIN match_visits USING (ippdate)
