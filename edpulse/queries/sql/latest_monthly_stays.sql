-- uses: monthly_stays
SELECT * FROM monthly_stays
QUALIFY journal_partition = max(journal_partition) OVER (PARTITION BY site_uf, dt_daterdv, ist)
