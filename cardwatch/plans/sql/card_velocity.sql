-- card_velocity: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
WITH k AS (
  SELECT txn_id, card_id, merchant_id, CASE WHEN NOT isnan("Time") THEN "Time" END AS t, CASE WHEN NOT isnan(Amount) THEN Amount END AS Amount, Class
  FROM keyed_txns
)
SELECT txn_id, card_id, merchant_id,
  CASE WHEN card_id IS NOT NULL AND t IS NOT NULL THEN (SELECT count(*) FROM k b WHERE b.card_id = k.card_id AND b.t > k.t - 3600 AND b.t <= k.t) END AS card_velocity_1h,
  CASE WHEN merchant_id IS NOT NULL AND t IS NOT NULL THEN (SELECT count(*) FROM k b WHERE b.merchant_id = k.merchant_id AND b.t > k.t - 3600 AND b.t <= k.t) END AS merchant_velocity_1h
FROM k
