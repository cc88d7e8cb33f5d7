-- uses: run_store_matches
SELECT * EXCLUDE (run_id) FROM run_store_matches
