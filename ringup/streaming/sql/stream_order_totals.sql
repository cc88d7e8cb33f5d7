-- uses: order_headers
SELECT * FROM order_headers
