-- uses: match_orders
SELECT
    delivery_date, count(*) AS row_count,
    count(DISTINCT order_id) AS order_count, count(DISTINCT txn_id) AS txn_count,
    (sum(order_sales) FILTER (nth = 1))::DECIMAL(28, 2) AS order_sales,
    sum(matched_lines)::BIGINT AS matched_lines
FROM (SELECT *, row_number() OVER (PARTITION BY delivery_date, order_id) AS nth FROM match_orders)
GROUP BY delivery_date
