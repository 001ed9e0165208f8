-- Every value of the eleven tables as text, one row per delivered row and column.
WITH wide AS (
    SELECT 'user_account' AS table_name, user_account_id || '' AS row_key, to_json(t) AS cells
    FROM user_account t
    UNION ALL SELECT 'service_plan', plan_id, to_json(t) FROM service_plan t
    UNION ALL SELECT 'plan_price', plan_price_id, to_json(t) FROM plan_price t
    UNION ALL SELECT 'feature', feature_id, to_json(t) FROM feature t
    UNION ALL SELECT 'plan_feature', plan_id || ':' || feature_id, to_json(t) FROM plan_feature t
    UNION ALL SELECT 'user_subscription', subscription_id, to_json(t) FROM user_subscription t
    UNION ALL SELECT 'payment', payment_id, to_json(t) FROM payment t
    UNION ALL SELECT 'document_setting', document_setting_id, to_json(t) FROM document_setting t
    UNION ALL SELECT 'document_metadata', document_metadata_id, to_json(t) FROM document_metadata t
    UNION ALL SELECT 'ai_request', ai_request_id, to_json(t) FROM ai_request t
    UNION ALL SELECT 'ad_impression', ad_impression_id, to_json(t) FROM ad_impression t
)
SELECT table_name, row_key, column_name, json_extract_string(cells, column_name) AS cell
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM wide)
