-- uses: read_pos_lines
SELECT upc, l.* EXCLUDE (upc), description FROM read_pos_lines l LEFT JOIN products USING (upc)
