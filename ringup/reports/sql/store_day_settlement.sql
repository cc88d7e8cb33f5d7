-- uses: order_headers, merchandise_lines
WITH ordered AS (
    SELECT
        store_id, delivery_date AS business_date,
        count(*) AS orders, count(*) FILTER (order_sales IS NULL) AS unpriced, sum(order_sales) AS amount
    FROM order_headers GROUP BY ALL
), rung AS (
    SELECT store_id, pos_date AS business_date, count(DISTINCT txn_id) AS txns, sum(net_sales) AS amount
    FROM merchandise_lines WHERE tender_flag = 1 GROUP BY ALL
)
SELECT
    store_id, business_date, coalesce(ordered.orders, 0) AS order_count, coalesce(unpriced, 0) AS unpriced_orders,
    coalesce(ordered.amount, 0)::DECIMAL(28, 2) AS order_sales,
    coalesce(txns, 0) AS txn_count,
    coalesce(rung.amount, 0)::DECIMAL(28, 2) AS tender_sales,
    (order_sales - tender_sales)::DECIMAL(28, 2) AS sales_gap,
    (sum(sales_gap) OVER (PARTITION BY store_id ORDER BY business_date))::DECIMAL(28, 2) AS running_gap
FROM ordered FULL JOIN rung USING (store_id, business_date)
WHERE store_id IS NOT NULL AND business_date IS NOT NULL
