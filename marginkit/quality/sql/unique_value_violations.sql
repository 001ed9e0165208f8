-- uses: schema_cells
SELECT table_name, row_key, column_name AS rule_name,
       count(*) OVER (PARTITION BY column_name, cell) AS group_size
FROM schema_cells
WHERE column_name IN ('username', 'email', 'telephone', 'plan_name', 'feature_name')
  AND cell IS NOT NULL
QUALIFY group_size > 1
UNION ALL
SELECT 'plan_price', plan_price_id, 'ux_plan_price_one_active_per_interval',
       count(*) OVER (PARTITION BY plan_id, billing_interval) AS group_size
FROM plan_price
WHERE is_enabled AND plan_id IS NOT NULL
QUALIFY group_size > 1
