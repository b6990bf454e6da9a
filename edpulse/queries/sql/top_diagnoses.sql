-- uses: stay_attributes
SELECT site_uf, month, (row_number() OVER (site_month ORDER BY n_stays DESC, diagnosis))::INT AS position,
       diagnosis, n_stays, n_stays / sum(n_stays) OVER site_month AS share
FROM (SELECT site_uf, month, diagnosis, count(*) AS n_stays FROM stay_attributes WHERE diagnosis <> '' GROUP BY ALL)
WINDOW site_month AS (PARTITION BY site_uf, month)
QUALIFY position <= 10
