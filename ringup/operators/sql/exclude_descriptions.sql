-- uses: read_pos_lines
SELECT l.* FROM read_pos_lines l LEFT JOIN products USING (upc)
WHERE NOT regexp_matches(lower(coalesce(description, '')), '^crv| fee | reusable bag ')
