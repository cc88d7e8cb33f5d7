-- uses: order_match_status, prepare_pos
WITH singles AS (
    SELECT store_id AS order_store_id, pos_store_id, order_sales
    FROM order_match_status
    JOIN (SELECT txn_id, arg_min(store_id, line_id) AS pos_store_id FROM prepare_pos GROUP BY ALL) USING (txn_id)
    WHERE status = 'single'
)
SELECT
    order_store_id, pos_store_id, count(*) AS order_count, sum(order_sales)::DECIMAL(28, 2) AS order_sales,
    count(*) / (SELECT count(*) FROM singles WHERE order_store_id = flow.order_store_id) AS share,
    (SELECT count(*) FROM singles WHERE order_store_id = flow.pos_store_id AND pos_store_id = flow.order_store_id)
        AS reverse_count
FROM singles flow
WHERE order_store_id <> pos_store_id
GROUP BY order_store_id, pos_store_id
