-- cards_to_replace: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
WITH k AS (
  SELECT txn_id, card_id, merchant_id, CASE WHEN NOT isnan("Time") THEN "Time" END AS t, CASE WHEN NOT isnan(Amount) THEN Amount END AS Amount, Class
  FROM keyed_txns
),
f AS (SELECT card_id, min(t) AS first_fraud FROM k WHERE Class = 1 AND card_id IS NOT NULL GROUP BY card_id),
p AS (SELECT card_id, merchant_id, min(t) AS first_purchase FROM k WHERE Class = 0 AND card_id IS NOT NULL AND merchant_id IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
m AS (
  SELECT merchant_id, count(*) AS cards, count(*) FILTER (WHERE first_fraud > first_purchase) AS later_fraud_cards
  FROM p LEFT JOIN f USING (card_id) GROUP BY merchant_id
),
s AS (SELECT *, CAST((2 * later_fraud_cards * 1000000 + cards) // (2 * cards) AS DECIMAL(38,0)) / 10000 AS later_fraud_pct FROM m),
r AS (
  SELECT card_id, merchant_id, later_fraud_cards, later_fraud_pct,
    row_number() OVER (PARTITION BY card_id ORDER BY later_fraud_pct DESC, later_fraud_cards DESC, merchant_id) AS n
  FROM p JOIN s USING (merchant_id)
  WHERE later_fraud_cards > 0 AND card_id NOT IN (SELECT card_id FROM f)
)
SELECT card_id, merchant_id AS suspect_merchant_id, later_fraud_cards AS hit_cards, later_fraud_pct AS hit_pct FROM r WHERE n = 1
