-- online_card_features: the streamed card features after all rows, stated in SQL over the tables registered as views under their names (DuckDB).
WITH k AS (
  SELECT card_id, merchant_id, "Time" AS t, CASE WHEN NOT isnan(Amount) THEN CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)) END AS money,
    max("Time") OVER (PARTITION BY card_id) AS last_time
  FROM keyed_txns WHERE card_id IS NOT NULL AND NOT isnan("Time")
),
s AS (
  SELECT card_id, count(*) AS txns, max(t) AS last_time, count(*) FILTER (WHERE t > last_time - 3600) AS txns_last_hour,
    sum(money) AS volume, count(money) AS priced, count(DISTINCT merchant_id) AS merchants
  FROM k GROUP BY card_id
)
SELECT card_id, txns, last_time, txns_last_hour,
  CASE WHEN priced > 0 THEN CAST(sign(volume) * ((2 * abs(CAST(volume * 100 AS HUGEINT)) + priced) // (2 * priced)) AS DECIMAL(38,0)) / 100 END AS avg_amount,
  merchants
FROM s
