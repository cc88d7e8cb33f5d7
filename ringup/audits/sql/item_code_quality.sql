-- uses: normalize_codes
SELECT
    raw_code, upc, line_count,
    CASE
        WHEN NOT regexp_full_match(raw_code, '[0-9]+') THEN 'malformed'
        WHEN length(raw_code) <= 8 THEN 'short'
        WHEN list_sum([TRY_CAST(raw_code[-i] AS INT) * (3 - 2 * (i % 2)) FOR i IN range(1, length(raw_code) + 1)])
            % 10 = 0 THEN 'valid'
        ELSE 'invalid'
    END AS check_status,
    EXISTS (FROM products WHERE upc = c.upc) AS listed,
    EXISTS (FROM pos_lines WHERE upc = c.upc) AS sold,
    count(*) OVER (PARTITION BY upc) AS codes_sharing
FROM (SELECT raw_code, upc, count(*) AS line_count FROM normalize_codes WHERE raw_code IS NOT NULL GROUP BY ALL) c
