-- uses: sold_goods
SELECT DISTINCT * EXCLUDE (description) FROM sold_goods
