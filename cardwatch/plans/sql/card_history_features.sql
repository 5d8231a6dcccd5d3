-- card_history_features: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
WITH k AS (
  SELECT txn_id, card_id, merchant_id, CASE WHEN NOT isnan("Time") THEN "Time" END AS t, CASE WHEN NOT isnan(Amount) THEN Amount END AS Amount, Class
  FROM keyed_txns
),
h AS (
  SELECT a.txn_id, count(b.txn_id) AS prior_txns, a.t - max(b.t) AS seconds_since_prior,
    sum(CAST(CAST(b.Amount AS VARCHAR) AS DECIMAL(18,2))) AS volume, count(b.Amount) AS priced,
    count(DISTINCT b.merchant_id) AS prior_merchants,
    coalesce(bool_or(b.merchant_id = a.merchant_id), false) AS known_merchant
  FROM k a LEFT JOIN k b ON a.card_id = b.card_id AND b.t < a.t
  WHERE a.card_id IS NOT NULL AND a.t IS NOT NULL
  GROUP BY a.txn_id, a.t
)
SELECT k.txn_id, k.card_id, k.Class, h.prior_txns, h.seconds_since_prior,
  CASE WHEN priced > 0 THEN CAST(sign(volume) * ((2 * abs(CAST(volume * 100 AS HUGEINT)) + priced) // (2 * priced)) AS DECIMAL(38,0)) / 100 END AS prior_avg_amount,
  h.prior_merchants, CASE WHEN k.merchant_id IS NOT NULL THEN NOT h.known_merchant END AS is_new_merchant
FROM k LEFT JOIN h USING (txn_id)
