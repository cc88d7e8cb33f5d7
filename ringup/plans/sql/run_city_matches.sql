-- uses: run_city_candidates
SELECT * FROM run_city_candidates
QUALIFY qty_abs_diff IS NOT NULL
    AND rank() OVER (PARTITION BY run_id, order_id ORDER BY matched_lines DESC, qty_abs_diff) = 1
