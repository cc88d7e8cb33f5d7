-- uses: order_cities, search_window, order_headers, prepare_pos
SELECT
    city, start_date, end_date,
    (SELECT count(*) FROM stores WHERE city = c.city) AS store_count,
    (SELECT count(*) FROM order_headers WHERE city = c.city) AS order_count,
    (SELECT count(*) FROM order_headers WHERE city = c.city AND delivery_date > end_date) AS orders_after_window,
    (SELECT count(*) FROM prepare_pos WHERE city = c.city) AS pos_rows,
    (SELECT count(*) FROM prepare_pos WHERE city = c.city AND tender_flag = 1) AS tender_rows
FROM (
    SELECT
        city, (SELECT start_date FROM search_window) AS start_date, (SELECT end_date FROM search_window) AS end_date
    FROM order_cities
) c
