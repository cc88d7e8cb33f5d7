-- uses: order_headers, pos_baskets, order_codes, basket_codes
WITH pieces AS (
    SELECT order_id, txn_id, pos_date, o.item_count, basket_sales, list(upc) AS held
    FROM (FROM order_headers JOIN order_codes USING (order_id)) o
    JOIN (FROM pos_baskets JOIN basket_codes USING (txn_id)) b USING (store_id, upc)
    WHERE tender_sales > 0 AND pos_date - delivery_date BETWEEN -2 AND 6
    GROUP BY order_id, txn_id, pos_date, o.item_count, b.item_count, basket_sales
    HAVING 2 * count(*) > b.item_count AND 5 * count(*) < 4 * o.item_count
)
SELECT
    order_id, a.txn_id AS first_txn_id, b.txn_id AS second_txn_id, pos_date, item_count,
    len(list_distinct(a.held || b.held)) AS covered_items,
    (a.basket_sales + b.basket_sales)::DECIMAL(28, 2) AS combined_sales
FROM pieces a JOIN pieces b USING (order_id, pos_date, item_count)
WHERE a.txn_id < b.txn_id AND 5 * covered_items >= 4 * item_count
