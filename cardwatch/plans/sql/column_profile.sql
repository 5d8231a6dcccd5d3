-- column_profile: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
SELECT column_name, nulls, nans, negatives, zeros, "min", "max", mean, stddev FROM (
SELECT 0 AS pos, 'Time' AS column_name, CAST(count(*) FILTER (WHERE "Time" IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST("Time" AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST("Time" AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST("Time" AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST("Time" AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST("Time" AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST("Time" AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST("Time" AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST("Time" AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST("Time" AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST("Time" AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST("Time" AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST("Time" AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST("Time" AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 1 AS pos, 'V1' AS column_name, CAST(count(*) FILTER (WHERE V1 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V1 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V1 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V1 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V1 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V1 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V1 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V1 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V1 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V1 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V1 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V1 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V1 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V1 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 2 AS pos, 'V2' AS column_name, CAST(count(*) FILTER (WHERE V2 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V2 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V2 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V2 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V2 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V2 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V2 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V2 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V2 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V2 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V2 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V2 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V2 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V2 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 3 AS pos, 'V3' AS column_name, CAST(count(*) FILTER (WHERE V3 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V3 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V3 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V3 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V3 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V3 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V3 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V3 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V3 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V3 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V3 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V3 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V3 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V3 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 4 AS pos, 'V4' AS column_name, CAST(count(*) FILTER (WHERE V4 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V4 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V4 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V4 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V4 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V4 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V4 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V4 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V4 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V4 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V4 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V4 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V4 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V4 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 5 AS pos, 'V5' AS column_name, CAST(count(*) FILTER (WHERE V5 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V5 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V5 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V5 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V5 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V5 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V5 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V5 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V5 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V5 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V5 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V5 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V5 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V5 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 6 AS pos, 'V6' AS column_name, CAST(count(*) FILTER (WHERE V6 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V6 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V6 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V6 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V6 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V6 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V6 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V6 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V6 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V6 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V6 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V6 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V6 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V6 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 7 AS pos, 'V7' AS column_name, CAST(count(*) FILTER (WHERE V7 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V7 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V7 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V7 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V7 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V7 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V7 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V7 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V7 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V7 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V7 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V7 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V7 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V7 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 8 AS pos, 'V8' AS column_name, CAST(count(*) FILTER (WHERE V8 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V8 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V8 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V8 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V8 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V8 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V8 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V8 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V8 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V8 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V8 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V8 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V8 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V8 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 9 AS pos, 'V9' AS column_name, CAST(count(*) FILTER (WHERE V9 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V9 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V9 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V9 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V9 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V9 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V9 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V9 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V9 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V9 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V9 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V9 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V9 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V9 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 10 AS pos, 'V10' AS column_name, CAST(count(*) FILTER (WHERE V10 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V10 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V10 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V10 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V10 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V10 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V10 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V10 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V10 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V10 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V10 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V10 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V10 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V10 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 11 AS pos, 'V11' AS column_name, CAST(count(*) FILTER (WHERE V11 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V11 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V11 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V11 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V11 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V11 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V11 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V11 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V11 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V11 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V11 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V11 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V11 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V11 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 12 AS pos, 'V12' AS column_name, CAST(count(*) FILTER (WHERE V12 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V12 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V12 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V12 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V12 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V12 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V12 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V12 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V12 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V12 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V12 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V12 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V12 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V12 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 13 AS pos, 'V13' AS column_name, CAST(count(*) FILTER (WHERE V13 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V13 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V13 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V13 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V13 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V13 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V13 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V13 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V13 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V13 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V13 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V13 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V13 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V13 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 14 AS pos, 'V14' AS column_name, CAST(count(*) FILTER (WHERE V14 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V14 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V14 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V14 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V14 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V14 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V14 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V14 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V14 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V14 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V14 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V14 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V14 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V14 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 15 AS pos, 'V15' AS column_name, CAST(count(*) FILTER (WHERE V15 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V15 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V15 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V15 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V15 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V15 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V15 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V15 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V15 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V15 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V15 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V15 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V15 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V15 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 16 AS pos, 'V16' AS column_name, CAST(count(*) FILTER (WHERE V16 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V16 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V16 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V16 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V16 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V16 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V16 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V16 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V16 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V16 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V16 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V16 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V16 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V16 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 17 AS pos, 'V17' AS column_name, CAST(count(*) FILTER (WHERE V17 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V17 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V17 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V17 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V17 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V17 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V17 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V17 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V17 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V17 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V17 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V17 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V17 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V17 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 18 AS pos, 'V18' AS column_name, CAST(count(*) FILTER (WHERE V18 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V18 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V18 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V18 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V18 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V18 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V18 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V18 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V18 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V18 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V18 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V18 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V18 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V18 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 19 AS pos, 'V19' AS column_name, CAST(count(*) FILTER (WHERE V19 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V19 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V19 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V19 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V19 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V19 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V19 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V19 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V19 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V19 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V19 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V19 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V19 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V19 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 20 AS pos, 'V20' AS column_name, CAST(count(*) FILTER (WHERE V20 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V20 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V20 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V20 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V20 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V20 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V20 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V20 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V20 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V20 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V20 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V20 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V20 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V20 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 21 AS pos, 'V21' AS column_name, CAST(count(*) FILTER (WHERE V21 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V21 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V21 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V21 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V21 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V21 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V21 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V21 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V21 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V21 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V21 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V21 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V21 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V21 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 22 AS pos, 'V22' AS column_name, CAST(count(*) FILTER (WHERE V22 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V22 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V22 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V22 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V22 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V22 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V22 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V22 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V22 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V22 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V22 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V22 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V22 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V22 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 23 AS pos, 'V23' AS column_name, CAST(count(*) FILTER (WHERE V23 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V23 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V23 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V23 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V23 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V23 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V23 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V23 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V23 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V23 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V23 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V23 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V23 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V23 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 24 AS pos, 'V24' AS column_name, CAST(count(*) FILTER (WHERE V24 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V24 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V24 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V24 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V24 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V24 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V24 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V24 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V24 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V24 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V24 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V24 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V24 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V24 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 25 AS pos, 'V25' AS column_name, CAST(count(*) FILTER (WHERE V25 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V25 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V25 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V25 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V25 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V25 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V25 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V25 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V25 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V25 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V25 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V25 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V25 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V25 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 26 AS pos, 'V26' AS column_name, CAST(count(*) FILTER (WHERE V26 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V26 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V26 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V26 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V26 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V26 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V26 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V26 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V26 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V26 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V26 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V26 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V26 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V26 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 27 AS pos, 'V27' AS column_name, CAST(count(*) FILTER (WHERE V27 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V27 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V27 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V27 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V27 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V27 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V27 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V27 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V27 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V27 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V27 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V27 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V27 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V27 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 28 AS pos, 'V28' AS column_name, CAST(count(*) FILTER (WHERE V28 IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(V28 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(V28 AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(V28 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(V28 AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(V28 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(V28 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V28 AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(V28 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V28 AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(V28 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V28 AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(V28 AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(V28 AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 29 AS pos, 'Amount' AS column_name, CAST(count(*) FILTER (WHERE Amount IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(Amount AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(Amount AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(Amount AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(Amount AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(Amount AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(Amount AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(Amount AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(Amount AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(Amount AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(Amount AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(Amount AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(Amount AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(Amount AS DOUBLE) END) AS stddev FROM card_txns
UNION ALL
SELECT 30 AS pos, 'Class' AS column_name, CAST(count(*) FILTER (WHERE Class IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE coalesce(lower(CAST(CAST(Class AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE CAST(Class AS DOUBLE) < 0 AND NOT coalesce(lower(CAST(CAST(Class AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE CAST(Class AS DOUBLE) = 0 AND NOT coalesce(lower(CAST(CAST(Class AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false)) AS BIGINT) AS zeros, min(CASE WHEN NOT coalesce(lower(CAST(CAST(Class AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(Class AS DOUBLE) END) AS "min", max(CASE WHEN NOT coalesce(lower(CAST(CAST(Class AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(Class AS DOUBLE) END) AS "max", avg(CASE WHEN NOT coalesce(lower(CAST(CAST(Class AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(Class AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN NOT coalesce(lower(CAST(CAST(Class AS DOUBLE) AS VARCHAR)) LIKE '%nan%', false) THEN CAST(Class AS DOUBLE) END) AS stddev FROM card_txns
) ORDER BY pos
