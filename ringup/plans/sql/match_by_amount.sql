-- uses: run_amount_matches
SELECT * EXCLUDE (run_id) FROM run_amount_matches
