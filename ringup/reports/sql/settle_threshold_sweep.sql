-- uses: order_headers, prepare_orders, prepare_pos, match_by_store
WITH limits AS (
    SELECT unnest([0.5, 1, 2, 3, 5, 10])::DECIMAL(18, 2) AS max_gap
), still_open AS (
    SELECT * FROM (SELECT *, unnest((SELECT list(max_gap) FROM limits)) AS max_gap FROM prepare_orders) o
    WHERE order_id IS NOT NULL AND NOT EXISTS (
        FROM match_by_store m WHERE m.order_id = o.order_id AND tender_flag = 1 AND qty_abs_diff < max_gap
    )
)
SELECT
    max_gap, (SELECT count(*) FROM order_headers) - count(DISTINCT order_id) AS settled_orders,
    count(DISTINCT order_id) AS open_orders, count(DISTINCT o.line_id) AS open_lines, count(txn_id) AS city_pairs
FROM limits
LEFT JOIN still_open o USING (max_gap)
LEFT JOIN (FROM prepare_pos WHERE tender_flag = 1) USING (city, upc)
GROUP BY max_gap
