-- uses: run_winners
SELECT * EXCLUDE (run_id) FROM run_winners
