-- uses: merchandise_lines, pos_baskets
WITH contents AS (
    SELECT txn_id, list([upc, qty::VARCHAR, net_sales::VARCHAR] ORDER BY upc) AS content
    FROM (SELECT txn_id, upc, sum(qty) AS qty, sum(net_sales) AS net_sales FROM merchandise_lines GROUP BY ALL)
    GROUP BY txn_id
)
SELECT
    txn_id, min(txn_id) OVER alike AS original_txn_id, store_id, pos_date, basket_sales,
    count(*) OVER alike AS group_size
FROM pos_baskets JOIN contents USING (txn_id)
WHERE tender_sales > 0 AND store_id IS NOT NULL AND pos_date IS NOT NULL
WINDOW alike AS (PARTITION BY store_id, pos_date, content)
QUALIFY txn_id > original_txn_id
