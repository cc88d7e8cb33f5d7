-- uses: order_match_status, pos_baskets
SELECT
    order_id, txn_id, s.store_id, (order_sales - basket_sales)::DECIMAL(28, 2) AS sales_gap,
    avg(sales_gap) OVER store AS mean_gap,
    stddev_samp(sales_gap) OVER store AS gap_deviation,
    (sales_gap - mean_gap) / nullif(gap_deviation, 0) AS z_score
FROM order_match_status s JOIN pos_baskets USING (txn_id)
WHERE status = 'single' AND s.store_id IS NOT NULL
WINDOW store AS (PARTITION BY s.store_id)
QUALIFY abs(z_score) > 3
