-- uses: run_settings, run_orders, run_window, sold_goods
SELECT
    run_id, g.* EXCLUDE (division),
    count(*) OVER totalled AS pos_line_count,
    (sum(qty) OVER totalled)::DECIMAL(28, 4) AS pos_qty,
    (sum(net_sales) OVER totalled)::DECIMAL(28, 2) AS pos_sales
FROM sold_goods g
JOIN (SELECT DISTINCT run_id, city FROM run_orders) USING (city)
JOIN run_window USING (run_id)
WHERE pos_date BETWEEN start_date AND end_date
WINDOW totalled AS (
    PARTITION BY run_id, txn_id, CASE WHEN NOT (SELECT whole_transaction FROM run_settings) THEN upc END
)
