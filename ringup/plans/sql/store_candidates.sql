-- uses: run_store_candidates
SELECT * EXCLUDE (run_id) FROM run_store_candidates
