-- uses: run_shortlist
SELECT
    store_id, order_id, txn_id, tender_flag, matched_lines,
    count(*) OVER (PARTITION BY order_id) AS candidate_count
FROM run_shortlist
