-- uses: read_order_csv
SELECT r.*, count(DISTINCT export_id) OVER (PARTITION BY order_id) AS versions
FROM read_order_csv r JOIN order_exports USING (export_id)
WHERE order_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY received_at DESC, export_id DESC) = 1
