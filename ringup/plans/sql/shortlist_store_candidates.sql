-- uses: run_shortlist
SELECT order_id, store_id, txn_id, matched_lines, tender_flag FROM run_shortlist
