-- uses: run_lines
WITH kept AS (
    SELECT
        run_id, line_id, order_id, store_id, city,
        TRY_CAST(replace(regexp_extract(delivery_date, '^\d{4}[-/]\d{1,2}[-/]\d{1,2}'), '/', '-') AS DATE)
            AS delivery_date,
        CASE WHEN length(raw_code) > 8 THEN raw_code[:-2] ELSE raw_code END AS upc,
        item,
        CASE
            WHEN qty = 0 THEN round_even((revenue * 10000) / nullif(unit_price * 100, 0), 0)::DECIMAL(24) * 0.01
            ELSE qty
        END::DECIMAL(28, 4) AS qty,
        revenue,
        (fulfilment_type IN ('Substitution Item', 'Substitution Item - special request'))::INT AS substituted
    FROM run_lines LEFT JOIN stores USING (store_id)
    WHERE qty IS NOT NULL AND lower(is_redelivered) = 'false' AND item <> 'Bag Fee'
)
SELECT
    *,
    count(*) OVER o AS order_line_count,
    CASE WHEN count(qty) OVER o = count(*) OVER o THEN sum(qty) OVER o END::DECIMAL(28, 4) AS order_qty,
    CASE WHEN count(revenue) OVER o = count(*) OVER o THEN sum(revenue) OVER o END::DECIMAL(28, 2) AS order_sales,
    CASE WHEN count(substituted) OVER o = count(*) OVER o THEN sum(substituted) OVER o END::BIGINT
        AS substituted_count
FROM kept
WINDOW o AS (PARTITION BY run_id, order_id)
