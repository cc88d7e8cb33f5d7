-- uses: lines_by_delivery_day AS run_lines, delivery_day_window AS run_window, run_winners
SELECT DISTINCT * RENAME (run_id AS batch_date) FROM run_winners
