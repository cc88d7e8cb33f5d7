-- uses: run_shortlist
SELECT * EXCLUDE (run_id) FROM run_shortlist
