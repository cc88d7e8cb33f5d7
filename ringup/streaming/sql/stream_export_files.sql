-- uses: upsert_order_exports
SELECT
    store_id,
    TRY_CAST(replace(regexp_extract(delivery_date, '^\d{4}[-/]\d{1,2}[-/]\d{1,2}'), '/', '-') AS DATE)
        AS delivery_date,
    count(DISTINCT order_id) AS order_count, count(*) AS line_count,
    count(*) FILTER (fulfilment_type IN ('Substitution Item', 'Substitution Item - special request'))
        AS substituted_lines,
    coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
FROM upsert_order_exports
WHERE qty IS NOT NULL AND is_redelivered = 'false' AND item <> 'Bag Fee'
GROUP BY 1, 2
