-- Every column of the six exports with its place, its type and its counts.
WITH cells AS (
    SELECT 'journal' AS table_name, * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM journal) ON *)
    UNION ALL SELECT 'stay_registry', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM stay_registry) ON *)
    UNION ALL SELECT 'stay_versions', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM stay_versions) ON *)
    UNION ALL SELECT 'user_roles', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM user_roles) ON *)
    UNION ALL SELECT 'care_units', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM care_units) ON *)
    UNION ALL SELECT 'box_map', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM box_map) ON *)
), described AS (
    SELECT DISTINCT table_name, column_name, column_index AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type
    FROM duckdb_columns()
    WHERE table_name IN ('journal', 'stay_registry', 'stay_versions', 'user_roles', 'care_units', 'box_map')
)
SELECT d.*, count(value) AS n_rows, count(value) - count(value[1]) AS n_nulls, count(DISTINCT value[1]) AS n_distinct
FROM described d LEFT JOIN cells c ON c.table_name = d.table_name AND c.name = d.column_name
GROUP BY ALL
