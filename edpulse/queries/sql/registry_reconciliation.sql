-- uses: match_visits, keyed_registry
WITH visits AS (
    SELECT month, count(*) AS n_visits, count(*) FILTER (n_stays > 0) AS n_matched,
           count(*) FILTER (differs) AS n_different, count(*) FILTER (n_stays > 1) AS n_ambiguous
    FROM (
        SELECT strftime(dt_entree, '%Y-%m') AS month, ippdate,
               count(DISTINCT ist) AS n_stays, bool_or(is_different) AS differs
        FROM match_visits
        GROUP BY ALL
    )
    GROUP BY ALL
), stays AS (
    SELECT strftime(dt_entree, '%Y-%m') AS month, count(DISTINCT ist) AS n_registry,
           count(DISTINCT ist)
               FILTER (ist NOT IN (SELECT ist FROM match_visits WHERE ist IS NOT NULL)) AS n_registry_only
    FROM keyed_registry
    GROUP BY 1
)
SELECT coalesce(v.month, s.month) AS month, coalesce(COLUMNS('^n_'), 0)
FROM visits v FULL JOIN stays s ON v.month IS NOT DISTINCT FROM s.month
