-- uses: prepare_pos
SELECT txn_id, store_id, city, pos_date, upc, tender_flag, count(*) AS rung_lines
FROM prepare_pos WHERE txn_id IS NOT NULL GROUP BY ALL
