-- uses: read_pos_lines
SELECT store_id, l.* EXCLUDE (store_id), city, division FROM read_pos_lines l LEFT JOIN stores USING (store_id)
