-- uses: order_headers, stage_rows
SELECT
    s.stage,
    (SELECT count(*) FROM order_headers) - (
        SELECT count(DISTINCT order_id) FROM stage_rows
        WHERE stage = s.settled_by AND tender_flag = 1 AND qty_abs_diff < s.max_gap
    ) AS orders_in,
    count(order_id) AS row_count,
    count(DISTINCT order_id) AS orders_found,
    count(DISTINCT txn_id) AS txns_found,
    count(DISTINCT order_id) FILTER (txns > 1) AS orders_tied
FROM (
    VALUES ('store', NULL, NULL), ('city', 'store', 2), ('merge', NULL, NULL), ('amount', 'merge', 1),
        ('final', NULL, NULL)
) s(stage, settled_by, max_gap)
LEFT JOIN (
    SELECT *, count(DISTINCT txn_id) OVER (PARTITION BY stage, order_id) AS txns FROM stage_rows
) USING (stage)
GROUP BY s.stage, s.settled_by, s.max_gap
