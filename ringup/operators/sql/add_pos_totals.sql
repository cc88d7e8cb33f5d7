-- uses: flag_tender, sold_goods
SELECT
    *,
    count(*) OVER item AS pos_line_count,
    (sum(qty) OVER item)::DECIMAL(28, 4) AS pos_qty,
    (sum(net_sales) OVER item)::DECIMAL(28, 2) AS pos_sales
FROM flag_tender SEMI JOIN sold_goods USING (line_id)
WINDOW item AS (PARTITION BY txn_id, upc)
