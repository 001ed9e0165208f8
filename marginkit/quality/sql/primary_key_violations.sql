-- uses: schema_cells
SELECT DISTINCT table_name, row_key, count(*) AS copies
FROM schema_cells
GROUP BY table_name, row_key, column_name
HAVING count(*) > 1
