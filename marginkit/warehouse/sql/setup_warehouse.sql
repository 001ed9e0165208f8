-- uses: schema_cells, rejected_rows, table_row_counts
WITH keys AS (SELECT table_name, count(DISTINCT row_key) AS n FROM schema_cells GROUP BY ALL),
bad AS (SELECT table_name, count(DISTINCT row_key) AS n FROM rejected_rows GROUP BY ALL)
SELECT table_name, row_count AS rows_read, row_count - coalesce(keys.n, 0) AS rows_repeated,
       coalesce(bad.n, 0) AS rows_rejected, coalesce(keys.n, 0) - rows_rejected AS rows_loaded
FROM table_row_counts
LEFT JOIN keys USING (table_name)
LEFT JOIN bad USING (table_name)
