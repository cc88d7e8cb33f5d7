-- uses: read_pos_lines, search_window
SELECT * FROM read_pos_lines SEMI JOIN search_window ON pos_date BETWEEN start_date AND end_date
