-- The pairs that no pass may consider. By default there are none.
SELECT 0::BIGINT AS order_id, 0::BIGINT AS txn_id WHERE false
