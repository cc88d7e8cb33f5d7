-- uses: prepare_orders
SELECT
    store_id, upc, count(*) AS line_count, sum(substituted)::BIGINT AS substituted_lines,
    substituted_lines / line_count AS store_rate,
    sum(substituted_lines) OVER (PARTITION BY upc) / sum(line_count) OVER (PARTITION BY upc) AS chain_rate,
    (rank() OVER (PARTITION BY store_id ORDER BY substituted_lines DESC))::INT AS item_rank
FROM prepare_orders
WHERE store_id IS NOT NULL AND upc IS NOT NULL AND substituted IS NOT NULL
GROUP BY store_id, upc
QUALIFY substituted_lines > 0 AND item_rank <= 10
