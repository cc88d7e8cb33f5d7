-- uses: order_headers, match_orders, prepare_pos, search_window
SELECT
    order_id, store_id, delivery_date, order_sales,
    CASE
        WHEN delivery_date IS NULL THEN 'no_date'
        WHEN order_qty IS NULL OR order_sales IS NULL THEN 'no_totals'
        WHEN city IS NULL THEN 'no_city'
        WHEN delivery_date > (SELECT end_date FROM search_window) THEN 'after_window'
        WHEN NOT EXISTS (FROM prepare_pos p WHERE p.store_id = h.store_id AND p.pos_date = h.delivery_date)
            THEN 'no_till_lines'
        ELSE 'not_found'
    END AS reason
FROM order_headers h ANTI JOIN match_orders USING (order_id)
