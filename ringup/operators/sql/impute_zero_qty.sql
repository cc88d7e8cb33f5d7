-- uses: export_lines
SELECT * REPLACE (
    CASE
        WHEN qty = 0 THEN round_even((revenue * 10000) / nullif(unit_price * 100, 0), 0)::DECIMAL(24) * 0.01
        ELSE qty
    END::DECIMAL(28, 4) AS qty
)
FROM export_lines
