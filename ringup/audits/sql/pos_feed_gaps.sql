-- uses: order_headers
WITH calendar AS (
    SELECT store_id, unnest((
        SELECT generate_series(min(pos_date), max(pos_date), INTERVAL 1 DAY) FROM pos_lines
    ))::DATE AS pos_date
    FROM stores
), silent AS (
    SELECT
        *, pos_date - (row_number() OVER (PARTITION BY store_id ORDER BY pos_date))::INT AS streak,
        (SELECT count(*) FROM order_headers WHERE store_id = c.store_id AND delivery_date = c.pos_date) AS due
    FROM calendar c ANTI JOIN pos_lines USING (store_id, pos_date)
)
SELECT
    store_id, min(pos_date) AS gap_start, max(pos_date) AS gap_end, count(*)::INT AS gap_days,
    sum(due)::BIGINT AS order_count
FROM silent GROUP BY store_id, streak
