-- uses: run_city_matches
SELECT * EXCLUDE (run_id) FROM run_city_matches
