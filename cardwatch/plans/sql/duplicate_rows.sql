-- duplicate_rows: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
SELECT "Time", V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount, Class, ingested_at, CAST(count(*) AS BIGINT) AS copies FROM card_txns GROUP BY ALL HAVING count(*) > 1
