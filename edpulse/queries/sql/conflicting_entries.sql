-- uses: bronze_journal_monthly
SELECT ipp, ippdate, count(DISTINCT action_detail) AS n_dt,
       first(action_detail ORDER BY norec, action_detail) AS example_daterdv
FROM bronze_journal_monthly
WHERE action_code = 'DATERDV'
GROUP BY ipp, ippdate
HAVING n_dt > 1
