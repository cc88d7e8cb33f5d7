-- uses: run_orders, run_pos, run_merged, run_barred
SELECT DISTINCT
    run_id, store_id, p.city, order_id, txn_id, delivery_date, pos_date,
    (pos_date - delivery_date)::INT AS date_diff,
    1::DOUBLE AS tender_flag, order_line_count, order_line_count AS matched_lines, 1::DOUBLE AS match_ratio,
    pos_line_count::DOUBLE AS pos_line_count, substituted_count,
    round_even(100 * order_line_count / pos_line_count, 0) / 100 AS line_count_ratio,
    order_qty, pos_qty::DECIMAL(28, 8) AS pos_qty,
    (round_even(abs(order_qty - pos_qty) * 10000 / 100, 0)::DECIMAL(24) * 0.01)::DECIMAL(28, 2) AS qty_abs_diff,
    order_sales, pos_sales::DECIMAL(28, 8) AS pos_sales
FROM run_orders o
ANTI JOIN (FROM run_merged WHERE tender_flag = 1 AND qty_abs_diff < 1) USING (run_id, order_id)
JOIN run_pos p USING (run_id, store_id)
ANTI JOIN run_barred USING (order_id, txn_id)
WHERE p.tender_flag = 1 AND p.pos_sales = order_sales AND order_id IS NOT NULL AND txn_id IS NOT NULL
