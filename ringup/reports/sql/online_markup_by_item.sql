-- uses: prepare_orders, merchandise_lines
WITH online AS (
    SELECT p.store_id, upc, p.delivery_date, unit_price
    FROM prepare_orders p JOIN order_lines USING (line_id) WHERE unit_price > 0
), till AS (
    SELECT store_id, upc, pos_date, sum(net_sales) / sum(qty) AS price FROM merchandise_lines GROUP BY ALL
), ratios AS (
    SELECT online.upc, online.store_id, unit_price / price AS ratio
    FROM online ASOF JOIN till
        ON online.store_id = till.store_id AND online.upc = till.upc AND delivery_date >= pos_date
)
SELECT
    upc, count(*) AS line_count, count(DISTINCT store_id) AS store_count,
    avg(ratio) AS mean_ratio, median(ratio) AS median_ratio
FROM ratios GROUP BY upc
