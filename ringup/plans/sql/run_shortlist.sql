-- uses: run_store_candidates
SELECT * FROM run_store_candidates
QUALIFY rank() OVER (PARTITION BY run_id, store_id, order_id ORDER BY tender_flag DESC, matched_lines DESC) = 1
