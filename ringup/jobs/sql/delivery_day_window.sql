-- uses: run_lines
SELECT DISTINCT run_id, run_id - 2 AS start_date, run_id + 6 AS end_date FROM run_lines
