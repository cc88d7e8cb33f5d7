-- uses: store_overlap
SELECT * FROM store_overlap QUALIFY matched_lines = max(matched_lines) OVER (PARTITION BY order_id)
