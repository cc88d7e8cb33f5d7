-- uses: order_headers, pos_baskets, order_codes, basket_codes
WITH weights AS (
    SELECT upc, 1 + ln((1 + (SELECT count(*) FROM pos_baskets)) / (1 + count(txn_id))) AS weight
    FROM (FROM basket_codes UNION ALL BY NAME FROM order_codes) GROUP BY upc
), ordered AS (
    SELECT order_id, city, delivery_date, upc, weight, sum(weight) OVER (PARTITION BY order_id) AS total
    FROM order_headers JOIN order_codes USING (order_id) JOIN weights USING (upc)
), rung AS (
    SELECT txn_id, city, pos_date, upc, sum(weight) OVER (PARTITION BY txn_id) AS total
    FROM pos_baskets JOIN basket_codes USING (txn_id) JOIN weights USING (upc)
)
SELECT
    order_id, txn_id, count(*) AS shared_items,
    sum(weight) / (max(ordered.total) + max(rung.total) - sum(weight)) AS similarity,
    (pos_date - delivery_date)::INT AS date_diff
FROM ordered JOIN rung USING (city, upc)
WHERE date_diff BETWEEN -2 AND 6
GROUP BY order_id, txn_id, date_diff
HAVING similarity >= 0.55
