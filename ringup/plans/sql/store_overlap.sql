-- uses: store_candidates
SELECT order_id, store_id, txn_id, matched_lines, tender_flag FROM store_candidates
