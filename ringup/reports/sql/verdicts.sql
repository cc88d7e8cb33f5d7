SELECT order_id, txn_id, is_match AS verdict
FROM match_reviews WHERE is_match IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, txn_id ORDER BY reviewed_at DESC, review_id DESC) = 1
