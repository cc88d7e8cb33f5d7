-- uses: run_orders, run_pos, run_store_matches, run_barred
SELECT
    run_id, o.store_id, city, order_id, txn_id, delivery_date, pos_date,
    (pos_date - delivery_date)::INT AS date_diff,
    avg(tender_flag) AS tender_flag, order_line_count, count(*) AS matched_lines,
    round_even(100 * count(*) / order_line_count, 0) / 100 AS match_ratio,
    avg(pos_line_count) AS pos_line_count, substituted_count,
    round_even(100 * sum(order_line_count) / sum(pos_line_count), 0) / 100 AS line_count_ratio,
    order_qty,
    (round_even(sum(pos_qty) * 100000000 / count(*), 0)::DECIMAL(24) * 0.00000001)::DECIMAL(28, 8) AS pos_qty,
    (round_even(abs(sum(order_qty - pos_qty)) * 10000 / (100 * count(*)), 0)::DECIMAL(24) * 0.01)::DECIMAL(28, 2)
        AS qty_abs_diff,
    order_sales,
    (round_even(sum(pos_sales) * 100000000 / count(*), 0)::DECIMAL(24) * 0.00000001)::DECIMAL(28, 8) AS pos_sales
FROM run_orders o
ANTI JOIN (FROM run_store_matches WHERE tender_flag = 1 AND qty_abs_diff < 2) USING (run_id, order_id)
JOIN run_pos p USING (run_id, city, upc)
ANTI JOIN run_barred USING (order_id, txn_id)
WHERE tender_flag = 1 AND order_id IS NOT NULL AND txn_id IS NOT NULL
GROUP BY
    run_id, o.store_id, city, order_id, txn_id, delivery_date, pos_date,
    order_line_count, substituted_count, order_qty, order_sales
