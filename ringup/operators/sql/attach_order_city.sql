-- uses: export_lines
SELECT store_id, l.* EXCLUDE (store_id), city FROM export_lines l LEFT JOIN stores USING (store_id)
