-- uses: order_headers, pos_baskets
SELECT
    order_id, txn_id, store_id, order_sales, basket_sales,
    (order_sales - basket_sales)::DECIMAL(28, 2) AS sales_gap, (pos_date - delivery_date)::INT AS date_diff
FROM order_headers JOIN pos_baskets USING (store_id)
WHERE order_sales > 0 AND tender_sales > 0 AND date_diff BETWEEN -2 AND 6 AND abs(sales_gap) * 20 <= order_sales
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY abs(sales_gap), abs(date_diff)) = 1
