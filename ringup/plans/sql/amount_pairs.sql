-- uses: prepare_orders, prepare_pos
SELECT DISTINCT
    store_id, pos_sales, order_id, delivery_date, order_line_count, order_qty, order_sales, substituted_count,
    txn_id, p.city, pos_date, pos_line_count, pos_qty
FROM prepare_orders JOIN prepare_pos p USING (store_id)
WHERE tender_flag = 1 AND pos_sales = order_sales AND order_id IS NOT NULL AND txn_id IS NOT NULL
