-- amount_histogram: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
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
SELECT CASE WHEN Amount IS NULL THEN 'null' WHEN Amount < 0 THEN 'negative' WHEN Amount = 0 THEN 'zero'
  WHEN Amount < 1 THEN '(0,1)' WHEN Amount < 10 THEN '[1,10)' WHEN Amount < 100 THEN '[10,100)'
  WHEN Amount < 1000 THEN '[100,1000)' WHEN Amount < 10000 THEN '[1000,10000)' ELSE '>=10000' END AS bin,
  Class AS label, CAST(count(*) AS BIGINT) AS transactions
FROM b GROUP BY 1, 2
