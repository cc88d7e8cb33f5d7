-- uses: city_overlap
SELECT store_id, city, order_id, txn_id, delivery_date, pos_date, qty_abs_diff FROM city_overlap
