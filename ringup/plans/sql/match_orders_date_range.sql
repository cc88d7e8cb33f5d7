-- uses: given_window AS run_window, match_orders
SELECT * FROM match_orders
