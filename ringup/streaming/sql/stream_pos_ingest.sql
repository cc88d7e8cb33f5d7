SELECT
    if(txn_id IS NULL OR pos_date IS NULL OR store_id IS NULL, 'quarantine', 'history') AS destination,
    store_id, pos_date, count(*) AS line_count,
    count(*) FILTER (epoch(posted_at) >= epoch(pos_date + 1)) AS late_lines,
    coalesce(sum(net_sales), 0)::DECIMAL(28, 2) AS net_sales
FROM (SELECT DISTINCT * FROM pos_lines)
GROUP BY ALL
