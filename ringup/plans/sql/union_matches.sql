-- uses: match_by_store, match_by_city
SELECT * FROM match_by_store UNION ALL SELECT * FROM match_by_city
