-- uses: prepare_orders
WITH item_words AS (
    SELECT order_upc, item, len(words) AS size, unnest(words) AS word
    FROM (
        SELECT upc AS order_upc, item, list_distinct(regexp_extract_all(lower(item), '[\pL\p{Nd}]+')) AS words
        FROM (SELECT DISTINCT upc, item FROM prepare_orders ANTI JOIN products USING (upc))
    )
), product_words AS (
    SELECT upc AS product_upc, len(words) AS size, unnest(words) AS word
    FROM (SELECT upc, list_distinct(regexp_extract_all(lower(description), '[\pL\p{Nd}]+')) AS words FROM products)
)
SELECT order_upc, item, product_upc, count(*) / (i.size + p.size - count(*)) AS similarity
FROM item_words i JOIN product_words p USING (word)
GROUP BY order_upc, item, product_upc, i.size, p.size
HAVING 5 * count(*) >= 3 * (i.size + p.size - count(*))
QUALIFY similarity = max(similarity) OVER (PARTITION BY order_upc, item)
