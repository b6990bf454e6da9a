-- uses: act_lines
WITH orders AS (
    SELECT *, count(*) OVER (PARTITION BY act) AS n_act, count(DISTINCT ippdate) OVER () AS n_all
    FROM (
        SELECT DISTINCT ippdate, action_code_part AS act
        FROM act_lines
        WHERE action_code = 'ACTES' AND ippdate IS NOT NULL AND act IS NOT NULL AND etacte IS DISTINCT FROM 'SUPP'
    )
)
SELECT a.act AS act_a, b.act AS act_b, count(*) AS n_visits, a.n_act AS n_a, b.n_act AS n_b,
       count(*) * a.n_all / (a.n_act * b.n_act) AS lift
FROM orders a JOIN orders b ON a.ippdate = b.ippdate AND a.act < b.act
GROUP BY a.act, b.act, a.n_act, b.n_act, a.n_all
HAVING count(*) * 200 >= a.n_all
