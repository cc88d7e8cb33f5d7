-- uses: order_headers, match_orders, match_by_store, match_by_city
SELECT
    order_id, store_id, delivery_date, order_sales,
    CASE WHEN txns IS NULL THEN 'unmatched' WHEN txns = 1 THEN 'single' ELSE 'tied' END AS status,
    coalesce(txns, 0) AS txn_count, txn_id,
    CASE
        WHEN order_id IN (SELECT order_id FROM (FROM match_orders INTERSECT FROM match_by_store)) THEN 'store'
        WHEN order_id IN (SELECT order_id FROM (FROM match_orders INTERSECT FROM match_by_city)) THEN 'city'
        WHEN txns > 0 THEN 'amount'
    END AS found_by
FROM order_headers LEFT JOIN (
    SELECT order_id, count(DISTINCT txn_id) AS txns, min(txn_id) AS txn_id FROM match_orders GROUP BY order_id
) USING (order_id)
