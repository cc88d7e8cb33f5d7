-- uses: prepare_orders
SELECT * EXCLUDE (store_id, city, delivery_date, upc, item) FROM prepare_orders
