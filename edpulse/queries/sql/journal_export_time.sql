SELECT TIMESTAMP '2025-01-15 15:00:00' AS as_of
