-- row_count_between: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
SELECT CAST(count(*) AS BIGINT) AS observed, count(*) BETWEEN 280000 AND 290000 AS success FROM card_txns
