-- uses: prepare_orders, merchandise_lines
WITH ordered AS (
    SELECT store_id, delivery_date AS business_date, count(*) AS lines, sum(revenue) AS amount
    FROM prepare_orders GROUP BY ALL
), rung AS (
    SELECT store_id, pos_date AS business_date, count(*) AS lines, sum(net_sales) AS amount
    FROM merchandise_lines WHERE tender_flag = 1 GROUP BY ALL
)
SELECT
    store_id, business_date, coalesce(ordered.lines, 0) AS order_rows, coalesce(rung.lines, 0) AS tender_rows,
    coalesce(ordered.amount, 0)::DECIMAL(28, 2) AS order_revenue,
    coalesce(rung.amount, 0)::DECIMAL(28, 2) AS tender_sales,
    (order_revenue - tender_sales)::DECIMAL(28, 2) AS balance
FROM ordered FULL JOIN rung USING (store_id, business_date)
WHERE store_id IS NOT NULL AND business_date IS NOT NULL
