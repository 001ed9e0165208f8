SELECT 'plan_price' AS table_name, plan_price_id || '' AS row_key, 'price_positive' AS rule_name
FROM plan_price WHERE price < 0
UNION SELECT 'payment', payment_id, 'amount_positive' FROM payment WHERE amount < 0
UNION SELECT 'document_metadata', document_metadata_id, 'word_count_positive'
FROM document_metadata WHERE word_count < 0
UNION SELECT 'ai_request', ai_request_id, 'context_length_positive'
FROM ai_request WHERE context_length < 0
UNION SELECT 'user_account', user_account_id, 'ck_user_account_last_login_after_created'
FROM user_account WHERE last_login_date < created_date
UNION
SELECT 'document_metadata', document_metadata_id, 'ck_document_metadata_modified_after_created'
FROM document_metadata WHERE last_modified_date < created_date
UNION SELECT 'user_subscription', subscription_id, 'ck_subscription_dates_order'
FROM user_subscription WHERE plan_end_date <= plan_start_date
UNION SELECT 'user_subscription', subscription_id, 'ck_subscription_renewal_after_start'
FROM user_subscription WHERE next_renewal < plan_start_date
UNION SELECT 'plan_price', plan_price_id, 'ck_plan_price_currency_code_format'
FROM plan_price WHERE NOT regexp_full_match(currency_code, '[A-Z]{3}')
UNION SELECT 'payment', payment_id, 'ck_payment_currency_code_format'
FROM payment WHERE NOT regexp_full_match(currency_code, '[A-Z]{3}')
UNION SELECT 'plan_feature', plan_id || ':' || feature_id, 'ck_plan_feature_limits_nonnegative'
FROM plan_feature WHERE daily_limit < 0 OR monthly_limit < 0
UNION SELECT 'plan_feature', plan_id || ':' || feature_id, 'ck_plan_feature_disabled_has_no_limits'
FROM plan_feature WHERE NOT is_enabled AND (daily_limit IS NOT NULL OR monthly_limit IS NOT NULL)
