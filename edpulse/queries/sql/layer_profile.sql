-- uses: bronze_journal_batches, bronze_journal_monthly, bronze_registry_monthly, dim_care_units, dim_boxes
-- uses: latest_monthly_stays AS current_stays, journal_export_time AS export_time
-- uses: gold_entries, gold_delays, gold_quality, gold_crowding
-- Of the derived columns of silver, only whether they are null matters here. Stamps never are.
WITH all_builds AS (
    SELECT *, lower(mode_sortie_raw) AS mode_sortie,
           CASE WHEN contains(mode_sortie, 'hos') THEN true
                WHEN regexp_matches(mode_sortie, 'dom|sans|transf') THEN false END AS is_hospit,
           dt_hpioa - dt_daterdv AS d_entree_ioa, dt_hpmed - dt_daterdv AS d_entree_med,
           dt_hdecis - dt_daterdv AS d_entree_orient, dt_dhsortiesau - dt_daterdv AS d_entree_sortie,
           dt_dhsortiesau - dt_hdecis AS d_orient_sortie, d_entree_ioa AS ioa_lt15, d_entree_med AS med_lt60,
           CASE WHEN is_hospit THEN d_orient_sortie END AS d_decision_hospit_sortie,
           CASE WHEN NOT is_hospit THEN d_orient_sortie END AS d_decision_rad_sortie
    FROM monthly_stays
), counted AS (
    SELECT 'bronze_journal_batches' AS table_name, batch::VARCHAR AS partition_key, count(*) AS n_rows,
           count(DISTINCT row(norec)) AS n_keys, count(COLUMNS(*))
    FROM bronze_journal_batches GROUP BY partition_key
    UNION ALL BY NAME
    SELECT 'bronze_journal_monthly' AS table_name, month AS partition_key, count(*) AS n_rows,
           count(DISTINCT row(norec)) AS n_keys, count(COLUMNS(*))
    FROM bronze_journal_monthly GROUP BY partition_key
    UNION ALL BY NAME
    SELECT 'bronze_registry_monthly' AS table_name, month AS partition_key, count(*) AS n_rows,
           count(DISTINCT row(ipp, iep)) AS n_keys, count(COLUMNS(*))
    FROM bronze_registry_monthly GROUP BY partition_key
    UNION ALL BY NAME
    SELECT 'dim_care_units' AS table_name, NULL AS partition_key, count(*) AS n_rows,
           count(DISTINCT row(uf)) AS n_keys, count(COLUMNS(*))
    FROM dim_care_units GROUP BY partition_key
    UNION ALL BY NAME
    SELECT 'dim_boxes' AS table_name, NULL AS partition_key, count(*) AS n_rows,
           count(DISTINCT row(site_uf)) AS n_keys, count(COLUMNS(*))
    FROM dim_boxes GROUP BY partition_key
    UNION ALL BY NAME
    SELECT 'silver_stays' AS table_name, journal_partition AS partition_key, count(*) AS n_rows,
           count(DISTINCT row(site_uf, dt_daterdv, ist)) AS n_keys, count(COLUMNS(*)),
           count(*) AS ingested_at, count(*) AS ingest_run_id
    FROM all_builds GROUP BY partition_key
    UNION ALL BY NAME
    SELECT 'gold_entries' AS table_name, strftime(periode, '%Y-%m') AS partition_key, count(*) AS n_rows,
           count(DISTINCT row(site_uf, periode)) AS n_keys, count(COLUMNS(*)), count(*) AS computed_at
    FROM gold_entries GROUP BY partition_key
    UNION ALL BY NAME
    SELECT 'gold_delays' AS table_name, strftime(periode, '%Y-%m') AS partition_key, count(*) AS n_rows,
           count(DISTINCT row(site_uf, periode)) AS n_keys, count(COLUMNS(*)), count(*) AS computed_at
    FROM gold_delays GROUP BY partition_key
    UNION ALL BY NAME
    SELECT 'gold_quality' AS table_name, strftime(periode, '%Y-%m') AS partition_key, count(*) AS n_rows,
           count(DISTINCT row(site_uf, periode)) AS n_keys, count(COLUMNS(*)), count(*) AS computed_at
    FROM gold_quality GROUP BY partition_key
    UNION ALL BY NAME
    SELECT 'gold_crowding' AS table_name, strftime(date, '%Y-%m') AS partition_key, count(*) AS n_rows,
           count(DISTINCT row(site_uf, date, hour_int)) AS n_keys, count(COLUMNS(*)), count(*) AS computed_at
    FROM gold_crowding GROUP BY partition_key
)
SELECT table_name, partition_key, column_name,
       row_number() OVER (PARTITION BY table_name, partition_key ORDER BY n_filled, column_name)::INT AS position,
       n_rows, n_rows - n_filled AS n_nulls, n_nulls / n_rows AS null_rate, n_rows - n_keys AS n_duplicates
FROM counted UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, partition_key, n_rows, n_keys))))
