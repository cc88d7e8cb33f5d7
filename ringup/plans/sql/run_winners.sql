-- uses: run_settings, run_merged, run_amount_matches
SELECT * FROM (SELECT DISTINCT * FROM run_merged UNION ALL FROM run_amount_matches)
QUALIFY order_sales IS NOT NULL AND qty_abs_diff IS NOT NULL AND date_diff IS NOT NULL AND 1 = rank() OVER (
    PARTITION BY run_id, order_id
    ORDER BY
        tender_flag DESC,
        if((SELECT absolute_gap FROM run_settings), abs(order_sales - pos_sales), order_sales - pos_sales),
        qty_abs_diff, line_count_ratio DESC, abs(date_diff), matched_lines
)
