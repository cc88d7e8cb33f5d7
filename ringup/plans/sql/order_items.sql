-- uses: prepare_orders
SELECT order_id, store_id, city, delivery_date, upc, count(*) AS ordered_lines
FROM prepare_orders WHERE order_id IS NOT NULL GROUP BY ALL
