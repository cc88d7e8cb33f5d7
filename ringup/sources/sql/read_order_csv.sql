-- uses: export_files, check_order_exports
WITH split AS (
    SELECT
        export_id, [list_position(header, name) FOR name IN required] AS positions,
        generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM export_files JOIN check_order_exports USING (export_id)
    WHERE status = 'accepted'
), unquoted AS (
    SELECT export_id, record_no, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN list_select(regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1), positions)
    ] AS texts
    FROM split WHERE record_no > 0
)
SELECT
    export_id, record_no,
    TRY_CAST(f[1] AS BIGINT) AS order_id,
    f[2] AS delivery_date,
    TRY_CAST(f[3] AS BIGINT) AS store_id,
    regexp_replace(f[4], '^0+([0-9]+)$', '\1') AS raw_code,
    TRY_CAST(f[5] AS DECIMAL(18, 4)) AS qty,
    f[6] AS item,
    lower(f[7]) AS is_redelivered,
    TRY_CAST(f[8] AS DECIMAL(18, 2)) AS unit_price,
    TRY_CAST(f[9] AS DECIMAL(18, 2)) AS revenue,
    f[10] AS fulfilment_type
FROM (SELECT *, [nullif(nullif(text, ''), 'NA') FOR text IN texts] AS f FROM unquoted)
