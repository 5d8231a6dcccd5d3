-- card_block_savings: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
WITH k AS (
  SELECT txn_id, card_id, merchant_id, CASE WHEN NOT isnan("Time") THEN "Time" END AS t, CASE WHEN NOT isnan(Amount) THEN Amount END AS Amount, Class
  FROM keyed_txns
),
f AS (SELECT card_id, min(t) AS first_fraud FROM k WHERE Class = 1 AND card_id IS NOT NULL GROUP BY card_id),
d AS (SELECT unnest([0, 900, 3600, 21600, 86400]) AS delay_seconds),
r AS (
  SELECT delay_seconds, Class, CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)) AS amount, coalesce(t > first_fraud + delay_seconds, false) AS blocked
  FROM d CROSS JOIN k LEFT JOIN f USING (card_id)
)
SELECT CAST(delay_seconds AS BIGINT) AS delay_seconds,
  count(*) FILTER (WHERE blocked AND Class = 1) AS frauds_prevented, coalesce(sum(amount) FILTER (WHERE blocked AND Class = 1), 0) AS prevented_amount,
  count(*) FILTER (WHERE NOT blocked AND Class = 1) AS frauds_left, coalesce(sum(amount) FILTER (WHERE NOT blocked AND Class = 1), 0) AS left_amount,
  count(*) FILTER (WHERE blocked AND Class = 0) AS purchases_refused, coalesce(sum(amount) FILTER (WHERE blocked AND Class = 0), 0) AS refused_amount
FROM r GROUP BY delay_seconds
