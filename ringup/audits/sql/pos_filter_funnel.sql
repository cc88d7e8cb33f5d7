-- uses: search_window, order_cities
SELECT
    store_id,
    CASE
        WHEN start_date IS NULL THEN 'window'
        WHEN coalesce(qty, 0) <= 0 THEN 'qty'
        WHEN product_type = 'Promo' THEN 'promo'
        WHEN upc IN ('85249700848', '487') THEN 'code'
        WHEN coalesce(net_sales, 0) <= 0 THEN 'sales'
        WHEN order_cities.city IS NULL THEN 'city'
        WHEN regexp_matches(lower(description), '^crv| fee | reusable bag ') THEN 'description'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count, coalesce(sum(net_sales), 0)::DECIMAL(28, 2) AS net_sales
FROM pos_lines
LEFT JOIN stores USING (store_id)
LEFT JOIN order_cities USING (city)
LEFT JOIN products USING (upc)
LEFT JOIN search_window ON pos_date BETWEEN start_date AND end_date
GROUP BY 1, 2
