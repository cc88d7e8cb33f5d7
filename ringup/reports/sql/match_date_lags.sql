-- uses: match_orders
WITH lags AS (
    SELECT city, date_diff, count(*) AS match_count
    FROM (SELECT DISTINCT order_id, txn_id, city, date_diff FROM match_orders) GROUP BY ALL
)
SELECT
    city, this.date_diff, this.match_count,
    this.match_count / sum(other.match_count) AS share,
    sum(other.match_count) FILTER (other.date_diff <= this.date_diff) / sum(other.match_count)
        AS cumulative_share,
    sum(other.match_count) FILTER (abs(other.date_diff) <= abs(this.date_diff)) / sum(other.match_count)
        AS within_share
FROM lags this JOIN lags other USING (city)
GROUP BY city, this.date_diff, this.match_count
