-- uses: match_by_store, match_by_city, merge_item_matches, match_by_amount, match_orders
SELECT 'store' AS stage, * FROM match_by_store
UNION ALL SELECT 'city', * FROM match_by_city
UNION ALL SELECT 'merge', * FROM merge_item_matches
UNION ALL SELECT 'amount', * FROM match_by_amount
UNION ALL SELECT 'final', * FROM match_orders
