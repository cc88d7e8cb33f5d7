-- uses: match_orders, prepare_orders, merchandise_lines
WITH pairs AS (
    SELECT DISTINCT order_id, txn_id FROM match_orders
), ordered AS (
    SELECT
        order_id, txn_id, upc,
        sum(qty)::DECIMAL(28, 4) AS ordered_qty, sum(revenue)::DECIMAL(28, 2) AS ordered_sales
    FROM pairs JOIN prepare_orders USING (order_id) WHERE upc IS NOT NULL GROUP BY ALL
), rung AS (
    SELECT
        order_id, txn_id, upc,
        sum(qty)::DECIMAL(28, 4) AS rung_qty, sum(net_sales)::DECIMAL(28, 2) AS rung_sales
    FROM pairs JOIN merchandise_lines USING (txn_id) WHERE upc IS NOT NULL GROUP BY ALL
)
SELECT *, CASE
    WHEN rung.upc IS NULL THEN 'order_only'
    WHEN ordered.upc IS NULL THEN 'pos_only'
    WHEN ordered_qty <> rung_qty THEN 'qty_differs'
    WHEN ordered_sales <> rung_sales THEN 'amount_differs'
    ELSE 'equal'
END AS status
FROM ordered FULL JOIN rung USING (order_id, txn_id, upc)
