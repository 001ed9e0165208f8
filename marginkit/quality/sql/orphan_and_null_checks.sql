-- uses: foreign_key_violations, required_value_violations
WITH links(table_name, column_name, null_check) AS (
    VALUES ('plan_price', 'plan_id', 'null_plan_price_plan_id'),
           ('user_subscription', 'user_account_id', 'null_subscription_required_columns'),
           ('user_subscription', 'plan_price_id', 'null_subscription_required_columns'),
           ('payment', 'subscription_id', 'null_payment_subscription_id'),
           ('document_metadata', 'user_account_id', 'null_document_metadata_required_columns'),
           ('document_metadata', 'document_setting_id', 'null_document_metadata_required_columns'),
           ('ai_request', 'user_account_id', 'null_ai_request_required_columns'),
           ('ai_request', 'document_metadata_id', 'null_ai_request_required_columns'),
           ('ad_impression', 'user_account_id', 'null_ad_impression_user_account_id')
)
SELECT 'orphan_' || replace(table_name, 'user_', '') || '_' || column_name AS check_name,
       count(row_key) AS offending_rows
FROM links
LEFT JOIN (FROM foreign_key_violations UNION ALL BY NAME FROM required_value_violations)
USING (table_name, column_name)
GROUP BY ALL
UNION ALL
SELECT null_check, count(DISTINCT row_key)
FROM links
LEFT JOIN required_value_violations USING (table_name, column_name)
GROUP BY ALL
