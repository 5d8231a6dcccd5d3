-- feature_drift_by_day: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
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
dd AS (SELECT *, floor("Time" / 86400) AS d FROM b),
m AS (
SELECT 'V1' AS feature, avg(V1) FILTER (WHERE d = 0) AS mean_0, avg(V1) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V1) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V1) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V2' AS feature, avg(V2) FILTER (WHERE d = 0) AS mean_0, avg(V2) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V2) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V2) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V3' AS feature, avg(V3) FILTER (WHERE d = 0) AS mean_0, avg(V3) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V3) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V3) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V4' AS feature, avg(V4) FILTER (WHERE d = 0) AS mean_0, avg(V4) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V4) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V4) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V5' AS feature, avg(V5) FILTER (WHERE d = 0) AS mean_0, avg(V5) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V5) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V5) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V6' AS feature, avg(V6) FILTER (WHERE d = 0) AS mean_0, avg(V6) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V6) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V6) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V7' AS feature, avg(V7) FILTER (WHERE d = 0) AS mean_0, avg(V7) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V7) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V7) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V8' AS feature, avg(V8) FILTER (WHERE d = 0) AS mean_0, avg(V8) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V8) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V8) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V9' AS feature, avg(V9) FILTER (WHERE d = 0) AS mean_0, avg(V9) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V9) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V9) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V10' AS feature, avg(V10) FILTER (WHERE d = 0) AS mean_0, avg(V10) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V10) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V10) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V11' AS feature, avg(V11) FILTER (WHERE d = 0) AS mean_0, avg(V11) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V11) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V11) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V12' AS feature, avg(V12) FILTER (WHERE d = 0) AS mean_0, avg(V12) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V12) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V12) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V13' AS feature, avg(V13) FILTER (WHERE d = 0) AS mean_0, avg(V13) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V13) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V13) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V14' AS feature, avg(V14) FILTER (WHERE d = 0) AS mean_0, avg(V14) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V14) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V14) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V15' AS feature, avg(V15) FILTER (WHERE d = 0) AS mean_0, avg(V15) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V15) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V15) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V16' AS feature, avg(V16) FILTER (WHERE d = 0) AS mean_0, avg(V16) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V16) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V16) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V17' AS feature, avg(V17) FILTER (WHERE d = 0) AS mean_0, avg(V17) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V17) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V17) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V18' AS feature, avg(V18) FILTER (WHERE d = 0) AS mean_0, avg(V18) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V18) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V18) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V19' AS feature, avg(V19) FILTER (WHERE d = 0) AS mean_0, avg(V19) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V19) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V19) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V20' AS feature, avg(V20) FILTER (WHERE d = 0) AS mean_0, avg(V20) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V20) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V20) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V21' AS feature, avg(V21) FILTER (WHERE d = 0) AS mean_0, avg(V21) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V21) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V21) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V22' AS feature, avg(V22) FILTER (WHERE d = 0) AS mean_0, avg(V22) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V22) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V22) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V23' AS feature, avg(V23) FILTER (WHERE d = 0) AS mean_0, avg(V23) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V23) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V23) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V24' AS feature, avg(V24) FILTER (WHERE d = 0) AS mean_0, avg(V24) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V24) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V24) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V25' AS feature, avg(V25) FILTER (WHERE d = 0) AS mean_0, avg(V25) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V25) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V25) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V26' AS feature, avg(V26) FILTER (WHERE d = 0) AS mean_0, avg(V26) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V26) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V26) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V27' AS feature, avg(V27) FILTER (WHERE d = 0) AS mean_0, avg(V27) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V27) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V27) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'V28' AS feature, avg(V28) FILTER (WHERE d = 0) AS mean_0, avg(V28) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(V28) FILTER (WHERE d = 0) AS sd_0, stddev_samp(V28) FILTER (WHERE d = 1) AS sd_1 FROM dd
UNION ALL
SELECT 'Amount' AS feature, avg(Amount) FILTER (WHERE d = 0) AS mean_0, avg(Amount) FILTER (WHERE d = 1) AS mean_1,
  stddev_samp(Amount) FILTER (WHERE d = 0) AS sd_0, stddev_samp(Amount) FILTER (WHERE d = 1) AS sd_1 FROM dd
)
SELECT feature, mean_0, mean_1, sd_0, sd_1, CASE WHEN sd_0 IS NOT NULL AND sd_0 <> 0 THEN (mean_1 - mean_0) / sd_0 END AS shift FROM m
