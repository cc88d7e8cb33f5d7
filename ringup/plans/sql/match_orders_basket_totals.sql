-- uses: whole_basket_settings AS run_settings, match_orders
SELECT * FROM match_orders
