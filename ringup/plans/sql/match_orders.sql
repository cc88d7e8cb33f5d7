-- uses: run_winners
SELECT DISTINCT * EXCLUDE (run_id) FROM run_winners
