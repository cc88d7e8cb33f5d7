SELECT line_id, txn_id, pos_date, store_id, upc, qty, net_sales, product_type, account FROM pos_lines
