-- uses: merchandise_lines
SELECT city, upc, count(*) AS line_count, (sum(line_count) OVER (PARTITION BY city))::BIGINT AS city_lines
FROM merchandise_lines
WHERE city IS NOT NULL AND upc IS NOT NULL
GROUP BY city, upc
QUALIFY line_count * 200 >= city_lines
