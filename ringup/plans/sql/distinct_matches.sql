-- uses: union_matches
SELECT DISTINCT * FROM union_matches
