-- uses: run_store_matches, run_city_matches
SELECT * FROM (FROM run_store_matches UNION ALL FROM run_city_matches)
QUALIFY date_diff IS NOT NULL AND 1 = rank() OVER (
    PARTITION BY run_id, order_id
    ORDER BY matched_lines DESC, qty_abs_diff, line_count_ratio DESC, abs(date_diff)
)
