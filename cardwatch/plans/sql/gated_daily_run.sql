-- gated_daily_run: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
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
c AS (
SELECT 0 AS pos, 'row_count_between' AS check_name, NULL AS column_name, CAST(count(*) AS DOUBLE) AS observed, count(*) BETWEEN 280000 AND 290000 AS success FROM b
UNION ALL
SELECT 1, 'not_null', 'Time', CAST(count(*) FILTER (WHERE "Time" IS NULL) AS DOUBLE), count(*) FILTER (WHERE "Time" IS NULL) = 0 FROM b
UNION ALL
SELECT 2, 'not_null', 'V1', CAST(count(*) FILTER (WHERE V1 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V1 IS NULL) = 0 FROM b
UNION ALL
SELECT 3, 'not_null', 'V2', CAST(count(*) FILTER (WHERE V2 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V2 IS NULL) = 0 FROM b
UNION ALL
SELECT 4, 'not_null', 'V3', CAST(count(*) FILTER (WHERE V3 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V3 IS NULL) = 0 FROM b
UNION ALL
SELECT 5, 'not_null', 'V4', CAST(count(*) FILTER (WHERE V4 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V4 IS NULL) = 0 FROM b
UNION ALL
SELECT 6, 'not_null', 'V5', CAST(count(*) FILTER (WHERE V5 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V5 IS NULL) = 0 FROM b
UNION ALL
SELECT 7, 'not_null', 'V6', CAST(count(*) FILTER (WHERE V6 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V6 IS NULL) = 0 FROM b
UNION ALL
SELECT 8, 'not_null', 'V7', CAST(count(*) FILTER (WHERE V7 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V7 IS NULL) = 0 FROM b
UNION ALL
SELECT 9, 'not_null', 'V8', CAST(count(*) FILTER (WHERE V8 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V8 IS NULL) = 0 FROM b
UNION ALL
SELECT 10, 'not_null', 'V9', CAST(count(*) FILTER (WHERE V9 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V9 IS NULL) = 0 FROM b
UNION ALL
SELECT 11, 'not_null', 'V10', CAST(count(*) FILTER (WHERE V10 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V10 IS NULL) = 0 FROM b
UNION ALL
SELECT 12, 'not_null', 'V11', CAST(count(*) FILTER (WHERE V11 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V11 IS NULL) = 0 FROM b
UNION ALL
SELECT 13, 'not_null', 'V12', CAST(count(*) FILTER (WHERE V12 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V12 IS NULL) = 0 FROM b
UNION ALL
SELECT 14, 'not_null', 'V13', CAST(count(*) FILTER (WHERE V13 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V13 IS NULL) = 0 FROM b
UNION ALL
SELECT 15, 'not_null', 'V14', CAST(count(*) FILTER (WHERE V14 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V14 IS NULL) = 0 FROM b
UNION ALL
SELECT 16, 'not_null', 'V15', CAST(count(*) FILTER (WHERE V15 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V15 IS NULL) = 0 FROM b
UNION ALL
SELECT 17, 'not_null', 'V16', CAST(count(*) FILTER (WHERE V16 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V16 IS NULL) = 0 FROM b
UNION ALL
SELECT 18, 'not_null', 'V17', CAST(count(*) FILTER (WHERE V17 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V17 IS NULL) = 0 FROM b
UNION ALL
SELECT 19, 'not_null', 'V18', CAST(count(*) FILTER (WHERE V18 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V18 IS NULL) = 0 FROM b
UNION ALL
SELECT 20, 'not_null', 'V19', CAST(count(*) FILTER (WHERE V19 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V19 IS NULL) = 0 FROM b
UNION ALL
SELECT 21, 'not_null', 'V20', CAST(count(*) FILTER (WHERE V20 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V20 IS NULL) = 0 FROM b
UNION ALL
SELECT 22, 'not_null', 'V21', CAST(count(*) FILTER (WHERE V21 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V21 IS NULL) = 0 FROM b
UNION ALL
SELECT 23, 'not_null', 'V22', CAST(count(*) FILTER (WHERE V22 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V22 IS NULL) = 0 FROM b
UNION ALL
SELECT 24, 'not_null', 'V23', CAST(count(*) FILTER (WHERE V23 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V23 IS NULL) = 0 FROM b
UNION ALL
SELECT 25, 'not_null', 'V24', CAST(count(*) FILTER (WHERE V24 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V24 IS NULL) = 0 FROM b
UNION ALL
SELECT 26, 'not_null', 'V25', CAST(count(*) FILTER (WHERE V25 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V25 IS NULL) = 0 FROM b
UNION ALL
SELECT 27, 'not_null', 'V26', CAST(count(*) FILTER (WHERE V26 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V26 IS NULL) = 0 FROM b
UNION ALL
SELECT 28, 'not_null', 'V27', CAST(count(*) FILTER (WHERE V27 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V27 IS NULL) = 0 FROM b
UNION ALL
SELECT 29, 'not_null', 'V28', CAST(count(*) FILTER (WHERE V28 IS NULL) AS DOUBLE), count(*) FILTER (WHERE V28 IS NULL) = 0 FROM b
UNION ALL
SELECT 30, 'not_null', 'Amount', CAST(count(*) FILTER (WHERE Amount IS NULL) AS DOUBLE), count(*) FILTER (WHERE Amount IS NULL) = 0 FROM b
UNION ALL
SELECT 31, 'not_null', 'Class', CAST(count(*) FILTER (WHERE Class IS NULL) AS DOUBLE), count(*) FILTER (WHERE Class IS NULL) = 0 FROM b
UNION ALL
SELECT 32, 'accepted_values', 'Class', CAST(count(*) FILTER (WHERE Class NOT IN (0, 1)) AS DOUBLE), count(*) FILTER (WHERE Class NOT IN (0, 1)) = 0 FROM b
UNION ALL
SELECT 33, 'values_between', 'Amount', CAST(count(*) FILTER (WHERE Amount < 0) AS DOUBLE), count(*) FILTER (WHERE Amount < 0) = 0 FROM b
UNION ALL
SELECT 34, 'values_between', 'Time', CAST(count(*) FILTER (WHERE "Time" < 0) AS DOUBLE), count(*) FILTER (WHERE "Time" < 0) = 0 FROM b
),
r AS (SELECT 'raw' AS suite, 'transactions' AS table_name, check_name, column_name, observed, success FROM c),
m AS (
SELECT 'stg_transactions' AS table_name, 'not_null' AS check_name, 'transaction_time_seconds' AS column_name, CAST(count(*) FILTER (WHERE transaction_time_seconds IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE transaction_time_seconds IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at FROM b)
UNION ALL
SELECT 'stg_transactions' AS table_name, 'not_null' AS check_name, 'transaction_amount' AS column_name, CAST(count(*) FILTER (WHERE transaction_amount IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE transaction_amount IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at FROM b)
UNION ALL
SELECT 'stg_transactions' AS table_name, 'not_null' AS check_name, 'is_fraud' AS column_name, CAST(count(*) FILTER (WHERE is_fraud IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE is_fraud IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at FROM b)
UNION ALL
SELECT 'stg_transactions' AS table_name, 'not_null' AS check_name, 'ingested_at' AS column_name, CAST(count(*) FILTER (WHERE ingested_at IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE ingested_at IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at FROM b)
UNION ALL
SELECT 'stg_transactions', 'accepted_values', 'is_fraud', CAST(count(DISTINCT is_fraud) FILTER (WHERE is_fraud IS NOT NULL AND CAST(is_fraud AS VARCHAR) NOT IN ('0', '1')) AS DOUBLE), count(DISTINCT is_fraud) FILTER (WHERE is_fraud IS NOT NULL AND CAST(is_fraud AS VARCHAR) NOT IN ('0', '1')) = 0 FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at FROM b)
UNION ALL
SELECT 'int_fraud_features' AS table_name, 'not_null' AS check_name, 'transaction_time_seconds' AS column_name, CAST(count(*) FILTER (WHERE transaction_time_seconds IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE transaction_time_seconds IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at, hour AS transaction_hour, tier AS amount_bucket, velocity AS velocity_1h FROM s)
UNION ALL
SELECT 'int_fraud_features' AS table_name, 'not_null' AS check_name, 'transaction_amount' AS column_name, CAST(count(*) FILTER (WHERE transaction_amount IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE transaction_amount IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at, hour AS transaction_hour, tier AS amount_bucket, velocity AS velocity_1h FROM s)
UNION ALL
SELECT 'int_fraud_features' AS table_name, 'not_null' AS check_name, 'is_fraud' AS column_name, CAST(count(*) FILTER (WHERE is_fraud IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE is_fraud IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at, hour AS transaction_hour, tier AS amount_bucket, velocity AS velocity_1h FROM s)
UNION ALL
SELECT 'int_fraud_features' AS table_name, 'not_null' AS check_name, 'transaction_hour' AS column_name, CAST(count(*) FILTER (WHERE transaction_hour IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE transaction_hour IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at, hour AS transaction_hour, tier AS amount_bucket, velocity AS velocity_1h FROM s)
UNION ALL
SELECT 'int_fraud_features' AS table_name, 'not_null' AS check_name, 'amount_bucket' AS column_name, CAST(count(*) FILTER (WHERE amount_bucket IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE amount_bucket IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at, hour AS transaction_hour, tier AS amount_bucket, velocity AS velocity_1h FROM s)
UNION ALL
SELECT 'int_fraud_features' AS table_name, 'not_null' AS check_name, 'velocity_1h' AS column_name, CAST(count(*) FILTER (WHERE velocity_1h IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE velocity_1h IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at, hour AS transaction_hour, tier AS amount_bucket, velocity AS velocity_1h FROM s)
UNION ALL
SELECT 'int_fraud_features', 'accepted_values', 'is_fraud', CAST(count(DISTINCT is_fraud) FILTER (WHERE is_fraud IS NOT NULL AND CAST(is_fraud AS VARCHAR) NOT IN ('0', '1')) AS DOUBLE), count(DISTINCT is_fraud) FILTER (WHERE is_fraud IS NOT NULL AND CAST(is_fraud AS VARCHAR) NOT IN ('0', '1')) = 0 FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at, hour AS transaction_hour, tier AS amount_bucket, velocity AS velocity_1h FROM s)
UNION ALL
SELECT 'int_fraud_features', 'accepted_values', 'amount_bucket', CAST(count(DISTINCT amount_bucket) FILTER (WHERE amount_bucket IS NOT NULL AND CAST(amount_bucket AS VARCHAR) NOT IN ('micro', 'small', 'medium', 'large')) AS DOUBLE), count(DISTINCT amount_bucket) FILTER (WHERE amount_bucket IS NOT NULL AND CAST(amount_bucket AS VARCHAR) NOT IN ('micro', 'small', 'medium', 'large')) = 0 FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at, hour AS transaction_hour, tier AS amount_bucket, velocity AS velocity_1h FROM s)
UNION ALL
SELECT 'int_fraud_features', 'fraud_rate_below', 'is_fraud', CAST(CASE WHEN (count(is_fraud)) > 0 THEN CAST(CAST(sign(sum(is_fraud)) * ((2 * abs(CAST(sum(is_fraud) AS HUGEINT)) * 1000000 + (count(is_fraud))) // (2 * (count(is_fraud)))) AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4)) END AS DOUBLE), coalesce(CASE WHEN (count(is_fraud)) > 0 THEN CAST(CAST(sign(sum(is_fraud)) * ((2 * abs(CAST(sum(is_fraud) AS HUGEINT)) * 1000000 + (count(is_fraud))) // (2 * (count(is_fraud)))) AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4)) END < 5, true) FROM (SELECT "Time" AS transaction_time_seconds, Amount AS transaction_amount, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V6 AS pca_feature_06, V7 AS pca_feature_07, V8 AS pca_feature_08, V9 AS pca_feature_09, V10 AS pca_feature_10, V11 AS pca_feature_11, V12 AS pca_feature_12, V13 AS pca_feature_13, V14 AS pca_feature_14, V15 AS pca_feature_15, V16 AS pca_feature_16, V17 AS pca_feature_17, V18 AS pca_feature_18, V19 AS pca_feature_19, V20 AS pca_feature_20, V21 AS pca_feature_21, V22 AS pca_feature_22, V23 AS pca_feature_23, V24 AS pca_feature_24, V25 AS pca_feature_25, V26 AS pca_feature_26, V27 AS pca_feature_27, V28 AS pca_feature_28, ingested_at, hour AS transaction_hour, tier AS amount_bucket, velocity AS velocity_1h FROM s)
UNION ALL
SELECT 'fraud_mart' AS table_name, 'not_null' AS check_name, 'transaction_time_seconds' AS column_name, CAST(count(*) FILTER (WHERE transaction_time_seconds IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE transaction_time_seconds IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, hour AS transaction_hour, Amount AS transaction_amount, tier AS amount_bucket, CAST(velocity AS BIGINT) AS velocity_1h, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V14 AS pca_feature_14, V17 AS pca_feature_17, score AS risk_score, ingested_at FROM s)
UNION ALL
SELECT 'fraud_mart' AS table_name, 'not_null' AS check_name, 'is_fraud' AS column_name, CAST(count(*) FILTER (WHERE is_fraud IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE is_fraud IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, hour AS transaction_hour, Amount AS transaction_amount, tier AS amount_bucket, CAST(velocity AS BIGINT) AS velocity_1h, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V14 AS pca_feature_14, V17 AS pca_feature_17, score AS risk_score, ingested_at FROM s)
UNION ALL
SELECT 'fraud_mart' AS table_name, 'not_null' AS check_name, 'risk_score' AS column_name, CAST(count(*) FILTER (WHERE risk_score IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE risk_score IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, hour AS transaction_hour, Amount AS transaction_amount, tier AS amount_bucket, CAST(velocity AS BIGINT) AS velocity_1h, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V14 AS pca_feature_14, V17 AS pca_feature_17, score AS risk_score, ingested_at FROM s)
UNION ALL
SELECT 'fraud_mart' AS table_name, 'not_null' AS check_name, 'transaction_amount' AS column_name, CAST(count(*) FILTER (WHERE transaction_amount IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE transaction_amount IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, hour AS transaction_hour, Amount AS transaction_amount, tier AS amount_bucket, CAST(velocity AS BIGINT) AS velocity_1h, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V14 AS pca_feature_14, V17 AS pca_feature_17, score AS risk_score, ingested_at FROM s)
UNION ALL
SELECT 'fraud_mart' AS table_name, 'not_null' AS check_name, 'ingested_at' AS column_name, CAST(count(*) FILTER (WHERE ingested_at IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE ingested_at IS NULL) = 0 AS success FROM (SELECT "Time" AS transaction_time_seconds, hour AS transaction_hour, Amount AS transaction_amount, tier AS amount_bucket, CAST(velocity AS BIGINT) AS velocity_1h, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V14 AS pca_feature_14, V17 AS pca_feature_17, score AS risk_score, ingested_at FROM s)
UNION ALL
SELECT 'fraud_mart', 'accepted_values', 'is_fraud', CAST(count(DISTINCT is_fraud) FILTER (WHERE is_fraud IS NOT NULL AND CAST(is_fraud AS VARCHAR) NOT IN ('0', '1')) AS DOUBLE), count(DISTINCT is_fraud) FILTER (WHERE is_fraud IS NOT NULL AND CAST(is_fraud AS VARCHAR) NOT IN ('0', '1')) = 0 FROM (SELECT "Time" AS transaction_time_seconds, hour AS transaction_hour, Amount AS transaction_amount, tier AS amount_bucket, CAST(velocity AS BIGINT) AS velocity_1h, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V14 AS pca_feature_14, V17 AS pca_feature_17, score AS risk_score, ingested_at FROM s)
UNION ALL
SELECT 'fraud_mart', 'accepted_values', 'risk_score', CAST(count(DISTINCT risk_score) FILTER (WHERE risk_score IS NOT NULL AND CAST(risk_score AS VARCHAR) NOT IN ('LOW', 'MEDIUM', 'HIGH')) AS DOUBLE), count(DISTINCT risk_score) FILTER (WHERE risk_score IS NOT NULL AND CAST(risk_score AS VARCHAR) NOT IN ('LOW', 'MEDIUM', 'HIGH')) = 0 FROM (SELECT "Time" AS transaction_time_seconds, hour AS transaction_hour, Amount AS transaction_amount, tier AS amount_bucket, CAST(velocity AS BIGINT) AS velocity_1h, Class AS is_fraud, V1 AS pca_feature_01, V2 AS pca_feature_02, V3 AS pca_feature_03, V4 AS pca_feature_04, V5 AS pca_feature_05, V14 AS pca_feature_14, V17 AS pca_feature_17, score AS risk_score, ingested_at FROM s)
UNION ALL
SELECT 'reporting_mart' AS table_name, 'not_null' AS check_name, 'transaction_hour' AS column_name, CAST(count(*) FILTER (WHERE transaction_hour IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE transaction_hour IS NULL) = 0 AS success FROM (SELECT hour AS transaction_hour, CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(Class) AS BIGINT) AS total_fraud_transactions,
    CASE WHEN (count(Class)) > 0 THEN CAST(CAST(sign(sum(Class)) * ((2 * abs(CAST(sum(Class) AS HUGEINT)) * 1000000 + (count(Class))) // (2 * (count(Class)))) AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4)) END AS fraud_rate_pct,
    CASE WHEN (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) > 0 THEN CAST(CAST(sign(CAST((sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) * 100 AS HUGEINT)) + (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2))))) // (2 * (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END AS avg_transaction_amount,
    CAST(sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_transaction_volume,
    CAST(coalesce(sum(CASE WHEN Class = 1 THEN CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)) ELSE 0 END), 0) AS DECIMAL(38,2)) AS total_fraud_volume,
    CAST(count(*) FILTER (WHERE score = 'HIGH') AS BIGINT) AS high_risk_count,
    CAST(count(*) FILTER (WHERE score = 'MEDIUM') AS BIGINT) AS medium_risk_count,
    CAST(count(*) FILTER (WHERE score = 'LOW') AS BIGINT) AS low_risk_count FROM s GROUP BY hour)
UNION ALL
SELECT 'reporting_mart' AS table_name, 'not_null' AS check_name, 'total_transactions' AS column_name, CAST(count(*) FILTER (WHERE total_transactions IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE total_transactions IS NULL) = 0 AS success FROM (SELECT hour AS transaction_hour, CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(Class) AS BIGINT) AS total_fraud_transactions,
    CASE WHEN (count(Class)) > 0 THEN CAST(CAST(sign(sum(Class)) * ((2 * abs(CAST(sum(Class) AS HUGEINT)) * 1000000 + (count(Class))) // (2 * (count(Class)))) AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4)) END AS fraud_rate_pct,
    CASE WHEN (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) > 0 THEN CAST(CAST(sign(CAST((sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) * 100 AS HUGEINT)) + (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2))))) // (2 * (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END AS avg_transaction_amount,
    CAST(sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_transaction_volume,
    CAST(coalesce(sum(CASE WHEN Class = 1 THEN CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)) ELSE 0 END), 0) AS DECIMAL(38,2)) AS total_fraud_volume,
    CAST(count(*) FILTER (WHERE score = 'HIGH') AS BIGINT) AS high_risk_count,
    CAST(count(*) FILTER (WHERE score = 'MEDIUM') AS BIGINT) AS medium_risk_count,
    CAST(count(*) FILTER (WHERE score = 'LOW') AS BIGINT) AS low_risk_count FROM s GROUP BY hour)
UNION ALL
SELECT 'reporting_mart' AS table_name, 'not_null' AS check_name, 'fraud_rate_pct' AS column_name, CAST(count(*) FILTER (WHERE fraud_rate_pct IS NULL) AS DOUBLE) AS observed, count(*) FILTER (WHERE fraud_rate_pct IS NULL) = 0 AS success FROM (SELECT hour AS transaction_hour, CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(Class) AS BIGINT) AS total_fraud_transactions,
    CASE WHEN (count(Class)) > 0 THEN CAST(CAST(sign(sum(Class)) * ((2 * abs(CAST(sum(Class) AS HUGEINT)) * 1000000 + (count(Class))) // (2 * (count(Class)))) AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4)) END AS fraud_rate_pct,
    CASE WHEN (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) > 0 THEN CAST(CAST(sign(CAST((sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) * 100 AS HUGEINT)) + (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2))))) // (2 * (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END AS avg_transaction_amount,
    CAST(sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_transaction_volume,
    CAST(coalesce(sum(CASE WHEN Class = 1 THEN CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)) ELSE 0 END), 0) AS DECIMAL(38,2)) AS total_fraud_volume,
    CAST(count(*) FILTER (WHERE score = 'HIGH') AS BIGINT) AS high_risk_count,
    CAST(count(*) FILTER (WHERE score = 'MEDIUM') AS BIGINT) AS medium_risk_count,
    CAST(count(*) FILTER (WHERE score = 'LOW') AS BIGINT) AS low_risk_count FROM s GROUP BY hour)
UNION ALL
SELECT 'reporting_mart', 'unique', 'transaction_hour', CAST(count(*) AS DOUBLE), count(*) = 0 FROM (SELECT transaction_hour FROM (SELECT hour AS transaction_hour, CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(Class) AS BIGINT) AS total_fraud_transactions,
    CASE WHEN (count(Class)) > 0 THEN CAST(CAST(sign(sum(Class)) * ((2 * abs(CAST(sum(Class) AS HUGEINT)) * 1000000 + (count(Class))) // (2 * (count(Class)))) AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4)) END AS fraud_rate_pct,
    CASE WHEN (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) > 0 THEN CAST(CAST(sign(CAST((sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))) * 100 AS HUGEINT)) + (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2))))) // (2 * (count(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)))))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END AS avg_transaction_amount,
    CAST(sum(CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_transaction_volume,
    CAST(coalesce(sum(CASE WHEN Class = 1 THEN CAST(CAST(Amount AS VARCHAR) AS DECIMAL(18,2)) ELSE 0 END), 0) AS DECIMAL(38,2)) AS total_fraud_volume,
    CAST(count(*) FILTER (WHERE score = 'HIGH') AS BIGINT) AS high_risk_count,
    CAST(count(*) FILTER (WHERE score = 'MEDIUM') AS BIGINT) AS medium_risk_count,
    CAST(count(*) FILTER (WHERE score = 'LOW') AS BIGINT) AS low_risk_count FROM s GROUP BY hour) WHERE transaction_hour IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
)
SELECT * FROM r
UNION ALL
SELECT 'model', * FROM m WHERE (SELECT bool_and(success) FROM r)
