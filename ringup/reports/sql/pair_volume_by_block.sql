-- uses: prepare_orders, prepare_pos
WITH ordered AS (
    FROM prepare_orders WHERE order_id IS NOT NULL
), rung AS (
    FROM prepare_pos WHERE txn_id IS NOT NULL
), pairs AS (
    SELECT 'store' AS level, store_id, NULL AS city, upc, ordered.line_id FROM ordered JOIN rung USING (store_id, upc)
    UNION ALL
    SELECT 'city', NULL, city, upc, ordered.line_id FROM ordered JOIN rung USING (city, upc) WHERE tender_flag = 1
)
SELECT
    level, store_id, city, upc,
    count(DISTINCT line_id) AS order_rows, count(*) // order_rows AS pos_rows, count(*) AS pair_count,
    pair_count / sum(pair_count) OVER (PARTITION BY level) AS share,
    (rank() OVER (PARTITION BY level ORDER BY pair_count DESC))::INT AS block_rank
FROM pairs
GROUP BY level, store_id, city, upc
QUALIFY block_rank <= 100
