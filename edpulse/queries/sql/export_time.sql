-- When the warehouse's history was exported.
SELECT TIMESTAMP '2024-09-01 00:00:00' AS as_of
