-- uses: merchandise_lines
SELECT
    city, pos_date,
    sum(net_sales)::DECIMAL(28, 2) AS total_sales,
    sum(net_sales * tender_flag)::DECIMAL(28, 2) AS tender_sales,
    tender_sales / total_sales AS day_share,
    sum(tender_sales) OVER seven_days / sum(total_sales) OVER seven_days AS week_share
FROM merchandise_lines
WHERE city IS NOT NULL AND pos_date IS NOT NULL
GROUP BY city, pos_date
WINDOW seven_days AS (PARTITION BY city ORDER BY pos_date RANGE INTERVAL 6 DAYS PRECEDING)
