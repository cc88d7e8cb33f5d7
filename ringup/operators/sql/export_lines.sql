SELECT
    line_id, order_id, delivery_date, store_id, raw_code, qty, item, is_redelivered, unit_price, revenue,
    fulfilment_type
FROM order_lines
