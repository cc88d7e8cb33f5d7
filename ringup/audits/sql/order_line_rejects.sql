-- uses: parse_dates
WITH faults AS (
    SELECT
        line_id, order_id,
        list_distinct([
            if(qty IS NULL, 'no_qty', NULL),
            if(lower(is_redelivered) IS DISTINCT FROM 'false', 'redelivered', NULL),
            if(item IS NULL, 'no_item', NULL),
            if(item = 'Bag Fee', 'bag_fee', NULL)
        ]) AS fatal,
        list_distinct([
            if(order_id IS NULL, 'no_order_id', NULL),
            if(delivery_date IS NULL, 'bad_date', NULL),
            if(city IS NULL, 'no_city', NULL),
            if(raw_code IS NULL, 'no_code', NULL),
            if(revenue IS NULL, 'no_revenue', NULL),
            if(qty = 0 AND (revenue IS NULL OR unit_price IS NULL OR unit_price = 0), 'qty_unknown', NULL)
        ]) AS minor
    FROM parse_dates LEFT JOIN stores USING (store_id)
)
SELECT line_id, unnest(if(len(fatal) > 0, fatal, minor)) AS reason, order_id, len(fatal) > 0 AS dropped FROM faults
