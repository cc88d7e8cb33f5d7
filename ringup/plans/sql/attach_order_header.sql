-- uses: run_shortlist
SELECT
    order_id, store_id, txn_id, matched_lines, tender_flag,
    delivery_date, order_line_count, order_qty, order_sales, substituted_count
FROM run_shortlist
