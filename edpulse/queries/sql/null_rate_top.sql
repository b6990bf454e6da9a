-- uses: export_columns
SELECT table_name, place::INT AS position, column_name, n_nulls, n_nulls / greatest(n_rows, 1) AS null_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY n_nulls DESC, column_name) AS place
    FROM export_columns
)
WHERE place <= 10
