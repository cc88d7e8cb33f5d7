-- uses: prepare_orders
SELECT DISTINCT city FROM prepare_orders WHERE city IS NOT NULL
