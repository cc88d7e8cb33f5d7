-- uses: merchandise_lines, pos_baskets, order_headers, order_codes, basket_codes
WITH mirrors AS (
    SELECT txn_id
    FROM (FROM pos_baskets JOIN (SELECT txn_id, list(upc ORDER BY upc) AS codes FROM basket_codes GROUP BY ALL)
        USING (txn_id))
    JOIN (FROM order_headers JOIN (SELECT order_id, list(upc ORDER BY upc) AS codes FROM order_codes GROUP BY ALL)
        USING (order_id))
    USING (store_id, codes)
    WHERE len(codes) >= 3 AND pos_date - delivery_date BETWEEN -2 AND 6
)
SELECT
    prefix, count(*) AS txn_count, count(is_mirror) AS mirror_count, mirror_count / txn_count AS mirror_rate,
    prefix IN ('5391', '5553') AS listed
FROM (SELECT DISTINCT account[:4] AS prefix, txn_id FROM merchandise_lines)
LEFT JOIN (SELECT DISTINCT txn_id, true AS is_mirror FROM mirrors) USING (txn_id)
WHERE prefix IS NOT NULL AND txn_id IS NOT NULL
GROUP BY prefix
