WITH RECURSIVE named AS (
    SELECT [CASE WHEN length(number) >= 9 THEN number WHEN number <> '' THEN lpad(number, 9, '0') END
            FOR number IN [regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
                           FOR text IN [ipp, split_part(ippdate, '-', 1)]]] AS numbers
    FROM stay_registry
), links AS MATERIALIZED (
    SELECT numbers[1] AS here, numbers[2] AS there FROM named UNION SELECT numbers[2], numbers[1] FROM named
), reachable AS (
    SELECT here AS ipp, here AS other FROM links WHERE here IS NOT NULL
    UNION
    SELECT ipp, there FROM reachable JOIN links ON here = other WHERE there IS NOT NULL
)
SELECT ipp, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reachable GROUP BY ipp
