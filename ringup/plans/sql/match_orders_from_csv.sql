-- uses: lines_by_file AS run_lines, run_winners
SELECT DISTINCT * RENAME (run_id AS export_id) FROM run_winners
