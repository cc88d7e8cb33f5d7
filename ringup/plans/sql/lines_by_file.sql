-- uses: read_order_csv
SELECT * RENAME (export_id AS run_id, record_no AS line_id) FROM read_order_csv
