-- fraud_rate_guard: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
WITH r AS (SELECT CASE WHEN (count(Class)) > 0 THEN CAST(CAST(sign(sum(Class)) * ((2 * abs(CAST(sum(Class) AS HUGEINT)) * 1000000 + (count(Class))) // (2 * (count(Class)))) AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4)) END AS fraud_rate_pct FROM card_txns)
SELECT fraud_rate_pct, coalesce(fraud_rate_pct >= 5, false) AS fails FROM r
