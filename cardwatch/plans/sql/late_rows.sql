-- late_rows: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
WITH l AS (SELECT ingested_at, max(CASE WHEN lower(CAST("Time" AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE "Time" END) AS m FROM card_txns GROUP BY 1),
w AS (SELECT ingested_at, max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM l)
SELECT c."Time", V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount, Class, c.ingested_at, w.watermark, w.watermark - c."Time" AS lag_seconds
FROM card_txns c JOIN w ON c.ingested_at = w.ingested_at
WHERE CASE WHEN lower(CAST(c."Time" AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE c."Time" END IS NOT NULL AND c."Time" < w.watermark
