-- uses: export_columns
SELECT table_name, column_name, position, data_type, n_rows, (count(*) OVER (PARTITION BY table_name))::INT AS n_cols,
       n_distinct
FROM export_columns
