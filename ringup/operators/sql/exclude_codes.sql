-- uses: read_pos_lines
SELECT * FROM read_pos_lines WHERE coalesce(upc, '') NOT IN ('85249700848', '487')
