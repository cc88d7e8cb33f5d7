-- uses: pos_baskets, search_window, match_orders, prepare_pos
SELECT
    txn_id, store_id, city, pos_date, basket_sales, tender_sales,
    EXISTS (FROM prepare_pos WHERE txn_id = b.txn_id) AS searched
FROM pos_baskets b
SEMI JOIN search_window ON pos_date BETWEEN start_date AND end_date
ANTI JOIN match_orders USING (txn_id)
WHERE tender_sales > 0
