-- uses: bronze_journal_monthly
-- The lines that each build of the stays sees: all of them, or those of one month and the next.
SELECT unnest(['all', month, strftime(dt - INTERVAL 1 MONTH, '%Y-%m')]) AS build, * FROM bronze_journal_monthly
