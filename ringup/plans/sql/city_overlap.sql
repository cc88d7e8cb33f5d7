-- uses: run_city_candidates
SELECT * EXCLUDE (run_id) FROM run_city_candidates
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY matched_lines DESC) = 1
