-- uses: export_lines, filter_order_lines, parse_dates
SELECT run_id, l.*
FROM export_lines l JOIN (
    SELECT order_id, delivery_date AS run_id
    FROM parse_dates SEMI JOIN filter_order_lines USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_id) = 1
) USING (order_id)
WHERE run_id IS NOT NULL
