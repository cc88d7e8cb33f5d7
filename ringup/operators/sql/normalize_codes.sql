-- uses: export_lines
SELECT *, CASE WHEN length(raw_code) > 8 THEN raw_code[:-2] ELSE raw_code END AS upc FROM export_lines
