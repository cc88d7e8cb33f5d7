-- uses: read_pos_lines
SELECT * FROM read_pos_lines WHERE product_type IS DISTINCT FROM 'Promo'
