-- uses: order_match_status
SELECT
    CASE grouping(division, city, store_id)
        WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'division' ELSE 'total'
    END AS level,
    division, city, store_id, count(*) AS order_count,
    count(*) FILTER (status <> 'unmatched') AS matched_orders,
    count(*) FILTER (status = 'tied') AS tied_orders,
    matched_orders / order_count AS match_rate,
    coalesce(sum(order_sales) FILTER (status = 'unmatched'), 0)::DECIMAL(28, 2) AS unmatched_sales
FROM order_match_status LEFT JOIN stores USING (store_id)
GROUP BY ROLLUP (division, city, store_id)
HAVING count(*) > 0
