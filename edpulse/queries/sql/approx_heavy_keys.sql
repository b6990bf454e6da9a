-- uses: bronze_journal_monthly
SELECT field, value, count(*) AS n_lines
FROM bronze_journal_monthly UNPIVOT (value FOR field IN (ippdate, user_id, post_id))
GROUP BY ALL
HAVING count(*) * 100 >= (SELECT count(*) FROM bronze_journal_monthly)
