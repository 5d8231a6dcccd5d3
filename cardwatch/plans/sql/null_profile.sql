-- null_profile: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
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
n AS (
SELECT 0 AS pos, 'Time' AS column_name, CAST(count(*) FILTER (WHERE "Time" IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 1 AS pos, 'V1' AS column_name, CAST(count(*) FILTER (WHERE V1 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 2 AS pos, 'V2' AS column_name, CAST(count(*) FILTER (WHERE V2 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 3 AS pos, 'V3' AS column_name, CAST(count(*) FILTER (WHERE V3 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 4 AS pos, 'V4' AS column_name, CAST(count(*) FILTER (WHERE V4 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 5 AS pos, 'V5' AS column_name, CAST(count(*) FILTER (WHERE V5 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 6 AS pos, 'V6' AS column_name, CAST(count(*) FILTER (WHERE V6 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 7 AS pos, 'V7' AS column_name, CAST(count(*) FILTER (WHERE V7 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 8 AS pos, 'V8' AS column_name, CAST(count(*) FILTER (WHERE V8 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 9 AS pos, 'V9' AS column_name, CAST(count(*) FILTER (WHERE V9 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 10 AS pos, 'V10' AS column_name, CAST(count(*) FILTER (WHERE V10 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 11 AS pos, 'V11' AS column_name, CAST(count(*) FILTER (WHERE V11 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 12 AS pos, 'V12' AS column_name, CAST(count(*) FILTER (WHERE V12 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 13 AS pos, 'V13' AS column_name, CAST(count(*) FILTER (WHERE V13 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 14 AS pos, 'V14' AS column_name, CAST(count(*) FILTER (WHERE V14 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 15 AS pos, 'V15' AS column_name, CAST(count(*) FILTER (WHERE V15 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 16 AS pos, 'V16' AS column_name, CAST(count(*) FILTER (WHERE V16 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 17 AS pos, 'V17' AS column_name, CAST(count(*) FILTER (WHERE V17 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 18 AS pos, 'V18' AS column_name, CAST(count(*) FILTER (WHERE V18 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 19 AS pos, 'V19' AS column_name, CAST(count(*) FILTER (WHERE V19 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 20 AS pos, 'V20' AS column_name, CAST(count(*) FILTER (WHERE V20 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 21 AS pos, 'V21' AS column_name, CAST(count(*) FILTER (WHERE V21 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 22 AS pos, 'V22' AS column_name, CAST(count(*) FILTER (WHERE V22 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 23 AS pos, 'V23' AS column_name, CAST(count(*) FILTER (WHERE V23 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 24 AS pos, 'V24' AS column_name, CAST(count(*) FILTER (WHERE V24 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 25 AS pos, 'V25' AS column_name, CAST(count(*) FILTER (WHERE V25 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 26 AS pos, 'V26' AS column_name, CAST(count(*) FILTER (WHERE V26 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 27 AS pos, 'V27' AS column_name, CAST(count(*) FILTER (WHERE V27 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 28 AS pos, 'V28' AS column_name, CAST(count(*) FILTER (WHERE V28 IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 29 AS pos, 'Amount' AS column_name, CAST(count(*) FILTER (WHERE Amount IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 30 AS pos, 'Class' AS column_name, CAST(count(*) FILTER (WHERE Class IS NULL) AS BIGINT) AS null_count FROM b
UNION ALL
SELECT 31 AS pos, 'ingested_at' AS column_name, CAST(count(*) FILTER (WHERE ingested_at IS NULL) AS BIGINT) AS null_count FROM b
)
SELECT column_name, null_count FROM n WHERE null_count > 0 ORDER BY pos
