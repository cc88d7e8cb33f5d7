-- uses: order_items, till_items, city_overlap
SELECT c.store_id, c.city, c.order_id, c.txn_id, c.delivery_date, c.pos_date, o.upc, ordered_lines, rung_lines
FROM city_overlap c
JOIN order_items o
    ON o.order_id = c.order_id AND o.store_id = c.store_id AND o.delivery_date IS NOT DISTINCT FROM c.delivery_date
JOIN till_items t ON t.txn_id = c.txn_id AND t.city = c.city AND t.pos_date = c.pos_date AND t.upc = o.upc
WHERE t.tender_flag = 1
