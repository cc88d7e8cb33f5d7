-- uses: prepare_orders
SELECT min(delivery_date) - 2 AS start_date, min(delivery_date) + 6 AS end_date FROM prepare_orders
