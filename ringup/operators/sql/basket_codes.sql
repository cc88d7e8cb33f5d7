-- uses: merchandise_lines
SELECT DISTINCT txn_id, upc FROM merchandise_lines WHERE txn_id IS NOT NULL AND upc IS NOT NULL
