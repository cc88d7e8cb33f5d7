-- uses: prepare_orders, merchandise_lines
SELECT order_id, txn_id, count(*) AS matched_lines, count(DISTINCT upc) AS matched_items
FROM prepare_orders JOIN merchandise_lines USING (store_id, upc)
WHERE tender_flag = 1 AND pos_date - delivery_date BETWEEN -2 AND 6 AND order_id IS NOT NULL AND txn_id IS NOT NULL
GROUP BY ALL
