-- uses: schema_cells, table_row_counts
WITH declared AS (
    SELECT DISTINCT table_name, column_name, row_count
    FROM information_schema.columns
    JOIN table_row_counts USING (table_name)
)
SELECT table_name, column_name, row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM declared
LEFT JOIN schema_cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
