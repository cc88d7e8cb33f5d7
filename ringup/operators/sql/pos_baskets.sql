-- uses: merchandise_lines
SELECT
    txn_id, store_id, city, pos_date,
    count(*) OVER t AS line_count,
    count(DISTINCT upc) OVER t AS item_count,
    (sum(qty) OVER t)::DECIMAL(28, 4) AS basket_qty,
    (sum(net_sales) OVER t)::DECIMAL(28, 2) AS basket_sales,
    (sum(net_sales * tender_flag) OVER t)::DECIMAL(28, 2) AS tender_sales
FROM merchandise_lines
WHERE txn_id IS NOT NULL
WINDOW t AS (PARTITION BY txn_id)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY line_id) = 1
