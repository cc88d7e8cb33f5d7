-- The merchandise lines of the whole till history, replayed rows included.
SELECT
    line_id, txn_id, pos_date, store_id, city, division, upc, description, qty, net_sales, account,
    coalesce(account[:4] IN ('5391', '5553'), false)::INT AS tender_flag
FROM pos_lines LEFT JOIN stores USING (store_id) LEFT JOIN products USING (upc)
WHERE qty > 0 AND net_sales > 0
    AND product_type IS DISTINCT FROM 'Promo'
    AND coalesce(upc, '') NOT IN ('85249700848', '487')
    AND NOT regexp_matches(lower(coalesce(description, '')), '^crv| fee | reusable bag ')
