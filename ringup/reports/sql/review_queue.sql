-- uses: store_candidates, match_orders
SELECT
    order_id, (row_number() OVER strength)::INT AS place, store_id, txn_id, matched_lines, tender_flag, date_diff,
    matched_lines - lead(matched_lines) OVER strength AS margin,
    EXISTS (FROM match_orders m WHERE m.order_id = c.order_id AND m.txn_id = c.txn_id) AS chosen
FROM store_candidates c ANTI JOIN (
    SELECT order_id FROM match_orders
    GROUP BY order_id HAVING count(*) = 1 AND min(tender_flag) = 1 AND min(match_ratio) >= 0.5
) USING (order_id)
WINDOW strength AS (
    PARTITION BY order_id ORDER BY matched_lines DESC, tender_flag DESC, abs(date_diff), txn_id, store_id
)
QUALIFY place <= 3
