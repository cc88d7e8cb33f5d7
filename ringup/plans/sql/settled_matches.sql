-- uses: match_by_store
SELECT * FROM match_by_store WHERE tender_flag = 1 AND qty_abs_diff < 2
