-- uses: run_orders, run_pos, run_barred
WITH overlap AS (
    SELECT run_id, store_id, order_id, txn_id, count(*) AS matched_lines, avg(tender_flag) AS tender_flag
    FROM run_orders JOIN run_pos USING (run_id, store_id, upc) ANTI JOIN run_barred USING (order_id, txn_id)
    GROUP BY ALL
), first_order_lines AS (
    SELECT * FROM run_orders QUALIFY row_number() OVER (PARTITION BY run_id, order_id ORDER BY line_id) = 1
), first_till_lines AS (
    SELECT * FROM run_pos QUALIFY row_number() OVER (PARTITION BY run_id, txn_id ORDER BY line_id) = 1
)
SELECT
    run_id, overlap.store_id, p.city, order_id, txn_id, delivery_date, pos_date,
    (pos_date - delivery_date)::INT AS date_diff,
    overlap.tender_flag, order_line_count, matched_lines,
    round_even(100 * matched_lines / order_line_count, 0) / 100 AS match_ratio,
    pos_line_count::DOUBLE AS pos_line_count, substituted_count,
    round_even(100 * order_line_count / pos_line_count, 0) / 100 AS line_count_ratio,
    order_qty, pos_qty::DECIMAL(28, 8) AS pos_qty,
    (round_even(abs(order_qty - pos_qty) * 10000 / 100, 0)::DECIMAL(24) * 0.01)::DECIMAL(28, 2) AS qty_abs_diff,
    order_sales, pos_sales::DECIMAL(28, 8) AS pos_sales
FROM overlap
JOIN first_order_lines o USING (run_id, order_id)
JOIN first_till_lines p USING (run_id, txn_id)
