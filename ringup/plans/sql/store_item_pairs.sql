-- uses: prepare_orders, prepare_pos
SELECT store_id, order_id, txn_id, upc, ordered_lines, rung_lines, tender_lines
FROM (SELECT store_id, order_id, upc, count(*) AS ordered_lines FROM prepare_orders GROUP BY ALL)
JOIN (
    SELECT store_id, txn_id, upc, count(*) AS rung_lines, sum(tender_flag)::BIGINT AS tender_lines
    FROM prepare_pos GROUP BY ALL
) USING (store_id, upc)
WHERE order_id IS NOT NULL AND txn_id IS NOT NULL
