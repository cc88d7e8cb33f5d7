-- uses: merchandise_lines
SELECT
    txn_id, upc, count(*) AS pos_line_count,
    sum(qty)::DECIMAL(28, 4) AS pos_qty, sum(net_sales)::DECIMAL(28, 2) AS pos_sales,
    sum(tender_flag)::BIGINT AS tender_lines, min(line_id) AS first_line_id,
    arg_min_null(city, line_id) AS city, arg_min_null(pos_date, line_id) AS pos_date
FROM merchandise_lines
WHERE txn_id IS NOT NULL AND upc IS NOT NULL
GROUP BY txn_id, upc
