-- uses: match_orders, pos_baskets
SELECT
    txn_id, count(*) AS order_count, min(order_id) AS lowest_order_id, count(*) FILTER (txns = 1) AS sole_claims,
    sum(order_sales)::DECIMAL(28, 2) AS claimed_sales, basket_sales,
    (claimed_sales - basket_sales)::DECIMAL(28, 2) AS excess
FROM (
    SELECT DISTINCT order_id, txn_id, order_sales, count(DISTINCT txn_id) OVER (PARTITION BY order_id) AS txns
    FROM match_orders
) JOIN pos_baskets USING (txn_id)
GROUP BY txn_id, basket_sales
HAVING count(*) >= 2
