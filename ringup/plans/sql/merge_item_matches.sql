-- uses: run_merged
SELECT DISTINCT * EXCLUDE (run_id) FROM run_merged
