-- uses: prepare_orders
WITH used AS (
    SELECT 'orders' AS source, store_id, upc, delivery_date AS day FROM prepare_orders
    UNION ALL
    SELECT 'pos', store_id, upc, pos_date FROM (SELECT DISTINCT * FROM pos_lines)
)
SELECT source, field, missing_value, count(*) AS line_count, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT source, 'store_id' AS field, store_id::VARCHAR AS missing_value, day
    FROM used ANTI JOIN stores USING (store_id)
    UNION ALL
    SELECT source, 'upc', upc, day FROM used ANTI JOIN products USING (upc)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
