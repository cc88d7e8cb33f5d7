-- The export lines of each run. By default the whole export is one run.
SELECT 0 AS run_id, * FROM order_lines
