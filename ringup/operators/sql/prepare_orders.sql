-- uses: run_orders
SELECT * EXCLUDE (run_id) FROM run_orders
