-- uses: order_codes, basket_codes
SELECT order_id, txn_id, count(*) AS shared_items, count(*) / (o.size + b.size - count(*)) AS similarity
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS size FROM order_codes) o
JOIN (SELECT *, count(*) OVER (PARTITION BY txn_id) AS size FROM basket_codes) b USING (upc)
WHERE o.size >= 3 AND b.size >= 3
GROUP BY order_id, txn_id, o.size, b.size
HAVING 5 * count(*) >= 3 * (o.size + b.size - count(*))
