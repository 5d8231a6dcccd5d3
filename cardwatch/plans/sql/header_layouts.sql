-- header_layouts: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
SELECT list_transform(string_split(l.line, ','), lambda x: regexp_replace(regexp_replace(x, '\r$', ''), '^"(.*)"$', '\1')) AS columns,
  CAST(count(*) AS BIGINT) AS deliveries, min(f.delivered_at) AS first_delivered, max(f.delivered_at) AS last_delivered
FROM landed_lines l JOIN landed_files f ON l.delivery_id = f.delivery_id
WHERE l.line_no = 1
GROUP BY 1
