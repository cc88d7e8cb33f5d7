-- uses: prepare_orders
SELECT
    order_id, store_id, city, delivery_date, order_line_count,
    count(DISTINCT upc) OVER (PARTITION BY order_id) AS item_count,
    order_qty, order_sales, substituted_count
FROM prepare_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_id) = 1
