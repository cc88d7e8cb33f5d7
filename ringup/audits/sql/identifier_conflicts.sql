-- uses: prepare_orders
SELECT
    kind, id, count(*) AS line_count, count(DISTINCT store_id) AS store_count, count(DISTINCT day) AS date_count,
    min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT 'order' AS kind, order_id AS id, store_id, delivery_date AS day FROM prepare_orders
    UNION ALL
    SELECT 'transaction', txn_id, store_id, pos_date FROM (SELECT DISTINCT * FROM pos_lines)
)
WHERE id IS NOT NULL
GROUP BY kind, id
HAVING store_count > 1 OR date_count > 1
