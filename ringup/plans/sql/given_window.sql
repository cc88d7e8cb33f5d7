SELECT 0 AS run_id, DATE '2025-03-04' AS start_date, DATE '2025-03-13' AS end_date
