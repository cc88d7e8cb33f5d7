-- uses: order_headers, order_codes, merchandise_lines
SELECT order_id, store_id, city, delivery_date + 6 AS due_date, order_sales
FROM order_headers ANTI JOIN (
    SELECT order_id
    FROM order_headers JOIN order_codes USING (order_id) JOIN merchandise_lines USING (city, upc)
    WHERE tender_flag = 1 AND pos_date - delivery_date BETWEEN -2 AND 6
) USING (order_id)
WHERE city IS NOT NULL AND delivery_date + 6 < (SELECT max(pos_date) FROM pos_lines)
