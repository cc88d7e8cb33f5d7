-- uses: run_pos
SELECT * EXCLUDE (run_id) FROM run_pos
