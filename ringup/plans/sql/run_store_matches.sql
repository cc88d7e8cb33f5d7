-- uses: run_shortlist
SELECT * FROM run_shortlist
QUALIFY qty_abs_diff IS NOT NULL AND date_diff IS NOT NULL AND 1 = rank() OVER (
    PARTITION BY run_id, order_id
    ORDER BY tender_flag DESC, qty_abs_diff, match_ratio DESC, line_count_ratio DESC, abs(date_diff)
)
