-- first_hours: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
WITH b AS (
  SELECT
    CASE WHEN lower(CAST("Time" AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE "Time" END AS "Time",
    CASE WHEN lower(CAST(V1 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V1 END AS V1,
    CASE WHEN lower(CAST(V2 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V2 END AS V2,
    CASE WHEN lower(CAST(V3 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V3 END AS V3,
    CASE WHEN lower(CAST(V4 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V4 END AS V4,
    CASE WHEN lower(CAST(V5 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V5 END AS V5,
    CASE WHEN lower(CAST(V6 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V6 END AS V6,
    CASE WHEN lower(CAST(V7 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V7 END AS V7,
    CASE WHEN lower(CAST(V8 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V8 END AS V8,
    CASE WHEN lower(CAST(V9 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V9 END AS V9,
    CASE WHEN lower(CAST(V10 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V10 END AS V10,
    CASE WHEN lower(CAST(V11 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V11 END AS V11,
    CASE WHEN lower(CAST(V12 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V12 END AS V12,
    CASE WHEN lower(CAST(V13 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V13 END AS V13,
    CASE WHEN lower(CAST(V14 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V14 END AS V14,
    CASE WHEN lower(CAST(V15 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V15 END AS V15,
    CASE WHEN lower(CAST(V16 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V16 END AS V16,
    CASE WHEN lower(CAST(V17 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V17 END AS V17,
    CASE WHEN lower(CAST(V18 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V18 END AS V18,
    CASE WHEN lower(CAST(V19 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V19 END AS V19,
    CASE WHEN lower(CAST(V20 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V20 END AS V20,
    CASE WHEN lower(CAST(V21 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V21 END AS V21,
    CASE WHEN lower(CAST(V22 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V22 END AS V22,
    CASE WHEN lower(CAST(V23 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V23 END AS V23,
    CASE WHEN lower(CAST(V24 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V24 END AS V24,
    CASE WHEN lower(CAST(V25 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V25 END AS V25,
    CASE WHEN lower(CAST(V26 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V26 END AS V26,
    CASE WHEN lower(CAST(V27 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V27 END AS V27,
    CASE WHEN lower(CAST(V28 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE V28 END AS V28,
    CASE WHEN lower(CAST(Amount AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE Amount END AS Amount,
    Class,
    ingested_at
  FROM card_txns
),
v AS (
  SELECT b.*, CAST(floor("Time" / 3600) AS INTEGER) AS hour, CASE WHEN Amount < 10 THEN 'micro' WHEN Amount < 100 THEN 'small' WHEN Amount < 1000 THEN 'medium' ELSE 'large' END AS tier,
    row_number() OVER (PARTITION BY CAST(floor("Time" / 3600) AS INTEGER) ORDER BY "Time" NULLS LAST, Amount NULLS LAST, Class NULLS LAST, V1 NULLS LAST, V2 NULLS LAST, V3 NULLS LAST, V4 NULLS LAST, V5 NULLS LAST, V6 NULLS LAST, V7 NULLS LAST, V8 NULLS LAST, V9 NULLS LAST, V10 NULLS LAST, V11 NULLS LAST, V12 NULLS LAST, V13 NULLS LAST, V14 NULLS LAST, V15 NULLS LAST, V16 NULLS LAST, V17 NULLS LAST, V18 NULLS LAST, V19 NULLS LAST, V20 NULLS LAST, V21 NULLS LAST, V22 NULLS LAST, V23 NULLS LAST, V24 NULLS LAST, V25 NULLS LAST, V26 NULLS LAST, V27 NULLS LAST, V28 NULLS LAST, ingested_at NULLS LAST) AS velocity
  FROM b
),
s AS (SELECT v.*, CASE WHEN velocity > 10 AND Amount > 500 THEN 'HIGH' WHEN velocity > 5 OR Amount > 200 THEN 'MEDIUM' ELSE 'LOW' END AS score FROM v),
r AS (SELECT hour AS transaction_hour,
    CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(Class) AS BIGINT) AS total_fraud_transactions,
    CASE WHEN (count(Class)) > 0 THEN CAST(CAST(sign(sum(Class)) * ((2 * abs(CAST(sum(Class) AS HUGEINT)) * 1000000 + (count(Class))) // (2 * (count(Class)))) AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4)) END AS fraud_rate_pct,
    CASE WHEN (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) > 0 THEN CAST(CAST(sign(CAST((sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) * 100 AS HUGEINT)) + (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2))))) // (2 * (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END AS avg_transaction_amount,
    CAST(sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_transaction_volume,
    CAST(coalesce(sum(CASE WHEN Class = 1 THEN CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)) ELSE 0 END), 0) AS DECIMAL(38,2)) AS total_fraud_volume,
    CAST(count(*) FILTER (WHERE score = 'HIGH') AS BIGINT) AS high_risk_count,
    CAST(count(*) FILTER (WHERE score = 'MEDIUM') AS BIGINT) AS medium_risk_count,
    CAST(count(*) FILTER (WHERE score = 'LOW') AS BIGINT) AS low_risk_count
FROM s GROUP BY hour)
SELECT * FROM r ORDER BY transaction_hour ASC NULLS LAST LIMIT 10
