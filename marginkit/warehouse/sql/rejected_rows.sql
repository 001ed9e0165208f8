-- uses: schema_cells, required_value_violations, unique_value_violations, check_rule_violations
-- uses: enum_and_width_violations, foreign_key_violations
-- The rows that break a rule, and all that refer to one, however indirectly.
WITH RECURSIVE parents(parent, column_name) AS (
    VALUES ('service_plan', 'plan_id'), ('feature', 'feature_id'),
           ('user_account', 'user_account_id'), ('plan_price', 'plan_price_id'),
           ('user_subscription', 'subscription_id'), ('document_setting', 'document_setting_id'),
           ('document_metadata', 'document_metadata_id')
), links AS MATERIALIZED (FROM schema_cells JOIN parents USING (column_name)),
rejected AS (
    SELECT table_name, row_key
    FROM (FROM required_value_violations
          UNION ALL BY NAME FROM unique_value_violations
          UNION ALL BY NAME FROM check_rule_violations
          UNION ALL BY NAME FROM enum_and_width_violations
          UNION ALL BY NAME FROM foreign_key_violations)
    UNION
    SELECT links.table_name, links.row_key
    FROM rejected
    JOIN links ON links.parent = rejected.table_name AND links.cell = rejected.row_key
)
FROM rejected
