-- uses: run_shortlist
SELECT
    txn_id, order_id, store_id, matched_lines, tender_flag, pos_date, city,
    pos_line_count::BIGINT AS pos_line_count,
    pos_qty::DECIMAL(28, 4) AS pos_qty,
    pos_sales::DECIMAL(28, 2) AS pos_sales
FROM run_shortlist
