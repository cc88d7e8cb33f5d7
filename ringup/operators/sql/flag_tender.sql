-- uses: read_pos_lines
SELECT *, coalesce(account[:4] IN ('5391', '5553'), false)::INT AS tender_flag FROM read_pos_lines
