-- uses: read_pos_lines
SELECT * FROM read_pos_lines WHERE qty > 0 AND net_sales > 0
