-- component_profile_by_label: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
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
)
SELECT Class AS label, 'V1' AS feature, CAST(count(V1) AS BIGINT) AS n, avg(V1) AS mean, stddev_samp(V1) AS stddev, min(V1) AS "min", max(V1) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V2' AS feature, CAST(count(V2) AS BIGINT) AS n, avg(V2) AS mean, stddev_samp(V2) AS stddev, min(V2) AS "min", max(V2) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V3' AS feature, CAST(count(V3) AS BIGINT) AS n, avg(V3) AS mean, stddev_samp(V3) AS stddev, min(V3) AS "min", max(V3) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V4' AS feature, CAST(count(V4) AS BIGINT) AS n, avg(V4) AS mean, stddev_samp(V4) AS stddev, min(V4) AS "min", max(V4) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V5' AS feature, CAST(count(V5) AS BIGINT) AS n, avg(V5) AS mean, stddev_samp(V5) AS stddev, min(V5) AS "min", max(V5) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V6' AS feature, CAST(count(V6) AS BIGINT) AS n, avg(V6) AS mean, stddev_samp(V6) AS stddev, min(V6) AS "min", max(V6) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V7' AS feature, CAST(count(V7) AS BIGINT) AS n, avg(V7) AS mean, stddev_samp(V7) AS stddev, min(V7) AS "min", max(V7) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V8' AS feature, CAST(count(V8) AS BIGINT) AS n, avg(V8) AS mean, stddev_samp(V8) AS stddev, min(V8) AS "min", max(V8) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V9' AS feature, CAST(count(V9) AS BIGINT) AS n, avg(V9) AS mean, stddev_samp(V9) AS stddev, min(V9) AS "min", max(V9) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V10' AS feature, CAST(count(V10) AS BIGINT) AS n, avg(V10) AS mean, stddev_samp(V10) AS stddev, min(V10) AS "min", max(V10) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V11' AS feature, CAST(count(V11) AS BIGINT) AS n, avg(V11) AS mean, stddev_samp(V11) AS stddev, min(V11) AS "min", max(V11) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V12' AS feature, CAST(count(V12) AS BIGINT) AS n, avg(V12) AS mean, stddev_samp(V12) AS stddev, min(V12) AS "min", max(V12) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V13' AS feature, CAST(count(V13) AS BIGINT) AS n, avg(V13) AS mean, stddev_samp(V13) AS stddev, min(V13) AS "min", max(V13) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V14' AS feature, CAST(count(V14) AS BIGINT) AS n, avg(V14) AS mean, stddev_samp(V14) AS stddev, min(V14) AS "min", max(V14) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V15' AS feature, CAST(count(V15) AS BIGINT) AS n, avg(V15) AS mean, stddev_samp(V15) AS stddev, min(V15) AS "min", max(V15) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V16' AS feature, CAST(count(V16) AS BIGINT) AS n, avg(V16) AS mean, stddev_samp(V16) AS stddev, min(V16) AS "min", max(V16) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V17' AS feature, CAST(count(V17) AS BIGINT) AS n, avg(V17) AS mean, stddev_samp(V17) AS stddev, min(V17) AS "min", max(V17) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V18' AS feature, CAST(count(V18) AS BIGINT) AS n, avg(V18) AS mean, stddev_samp(V18) AS stddev, min(V18) AS "min", max(V18) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V19' AS feature, CAST(count(V19) AS BIGINT) AS n, avg(V19) AS mean, stddev_samp(V19) AS stddev, min(V19) AS "min", max(V19) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V20' AS feature, CAST(count(V20) AS BIGINT) AS n, avg(V20) AS mean, stddev_samp(V20) AS stddev, min(V20) AS "min", max(V20) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V21' AS feature, CAST(count(V21) AS BIGINT) AS n, avg(V21) AS mean, stddev_samp(V21) AS stddev, min(V21) AS "min", max(V21) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V22' AS feature, CAST(count(V22) AS BIGINT) AS n, avg(V22) AS mean, stddev_samp(V22) AS stddev, min(V22) AS "min", max(V22) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V23' AS feature, CAST(count(V23) AS BIGINT) AS n, avg(V23) AS mean, stddev_samp(V23) AS stddev, min(V23) AS "min", max(V23) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V24' AS feature, CAST(count(V24) AS BIGINT) AS n, avg(V24) AS mean, stddev_samp(V24) AS stddev, min(V24) AS "min", max(V24) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V25' AS feature, CAST(count(V25) AS BIGINT) AS n, avg(V25) AS mean, stddev_samp(V25) AS stddev, min(V25) AS "min", max(V25) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V26' AS feature, CAST(count(V26) AS BIGINT) AS n, avg(V26) AS mean, stddev_samp(V26) AS stddev, min(V26) AS "min", max(V26) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V27' AS feature, CAST(count(V27) AS BIGINT) AS n, avg(V27) AS mean, stddev_samp(V27) AS stddev, min(V27) AS "min", max(V27) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'V28' AS feature, CAST(count(V28) AS BIGINT) AS n, avg(V28) AS mean, stddev_samp(V28) AS stddev, min(V28) AS "min", max(V28) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
UNION ALL
SELECT Class AS label, 'Amount' AS feature, CAST(count(Amount) AS BIGINT) AS n, avg(Amount) AS mean, stddev_samp(Amount) AS stddev, min(Amount) AS "min", max(Amount) AS "max" FROM b WHERE Class IN (0, 1) GROUP BY Class
