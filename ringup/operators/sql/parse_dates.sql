-- uses: export_lines
SELECT * REPLACE (
    TRY_CAST(replace(regexp_extract(delivery_date, '^\d{4}[-/]\d{1,2}[-/]\d{1,2}'), '/', '-') AS DATE)
        AS delivery_date
)
FROM export_lines
