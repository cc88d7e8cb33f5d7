-- uses: run_orders
SELECT run_id, min(delivery_date) - 2 AS start_date, min(delivery_date) + 6 AS end_date
FROM run_orders GROUP BY run_id
