-- uses: match_orders_from_csv, upsert_order_exports
SELECT * FROM match_orders_from_csv SEMI JOIN upsert_order_exports USING (export_id, order_id)
