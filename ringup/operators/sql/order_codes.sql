-- uses: prepare_orders
SELECT DISTINCT order_id, upc FROM prepare_orders WHERE order_id IS NOT NULL AND upc IS NOT NULL
