-- uses: match_orders_date_range
SELECT * FROM match_orders_date_range
