-- uses: schema_cells
SELECT DISTINCT table_name, row_key, column_name
FROM schema_cells
WHERE cell IS NULL
  AND column_name NOT IN
      ('telephone', 'feature_description', 'daily_limit', 'monthly_limit', 'word_count')
