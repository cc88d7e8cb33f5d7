-- uses: match_by_store, match_by_city, match_by_amount
WITH RECURSIVE links AS (
    SELECT DISTINCT order_id, txn_id
    FROM (FROM match_by_store UNION ALL FROM match_by_city UNION ALL FROM match_by_amount)
), rivals AS (
    SELECT DISTINCT a.order_id, b.order_id AS rival FROM links a JOIN links b USING (txn_id)
), reachable(order_id, other) AS (
    FROM rivals
    UNION
    SELECT reachable.order_id, rival FROM reachable JOIN rivals ON rivals.order_id = other
), clustered AS (
    FROM links JOIN (SELECT order_id, min(other) AS cluster_id FROM reachable GROUP BY ALL) USING (order_id)
)
SELECT kind, id, cluster_id, order_count, txn_count, link_count
FROM (
    SELECT 'order' AS kind, order_id AS id, cluster_id FROM clustered
    UNION
    SELECT 'transaction', txn_id, cluster_id FROM clustered
) JOIN (
    SELECT
        cluster_id, count(DISTINCT order_id) AS order_count, count(DISTINCT txn_id) AS txn_count,
        count(*) AS link_count
    FROM clustered GROUP BY cluster_id
) USING (cluster_id)
