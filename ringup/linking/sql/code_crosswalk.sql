-- uses: line_reconciliation
WITH swaps AS (
    SELECT max(upc) FILTER (status = 'order_only') AS order_upc, max(upc) FILTER (status = 'pos_only') AS pos_upc
    FROM line_reconciliation
    GROUP BY order_id, txn_id
    HAVING count(*) FILTER (status = 'order_only') = 1 AND count(*) FILTER (status = 'pos_only') = 1 AND count(*) >= 4
)
SELECT order_upc, pos_upc, count(*) AS votes, votes / sum(votes) OVER (PARTITION BY order_upc) AS vote_share
FROM swaps ANTI JOIN products ON upc = order_upc
GROUP BY order_upc, pos_upc
