-- uses: prepare_orders, settled_matches
SELECT order_id, line_id, store_id, city, delivery_date, upc, item, qty, revenue, substituted
FROM prepare_orders ANTI JOIN settled_matches USING (order_id)
WHERE order_id IS NOT NULL
