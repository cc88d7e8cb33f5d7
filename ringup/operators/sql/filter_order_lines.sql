-- uses: export_lines
SELECT * FROM export_lines WHERE qty IS NOT NULL AND lower(is_redelivered) = 'false' AND item <> 'Bag Fee'
