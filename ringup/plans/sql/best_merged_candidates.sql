-- uses: run_merged
SELECT * EXCLUDE (run_id) FROM run_merged
