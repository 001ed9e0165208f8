-- uses: schema_cells
WITH names AS (
    SELECT unnest(['user_account', 'service_plan', 'plan_price', 'feature', 'plan_feature',
                   'user_subscription', 'payment', 'document_setting', 'document_metadata',
                   'ai_request', 'ad_impression']) AS table_name
)
SELECT table_name, count(column_name) // greatest(count(DISTINCT column_name), 1) AS row_count
FROM names
LEFT JOIN schema_cells USING (table_name)
GROUP BY ALL
ORDER BY table_name
