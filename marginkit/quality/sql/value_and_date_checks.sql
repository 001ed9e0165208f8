-- uses: check_rule_violations
WITH checks(check_name, rule_name) AS (
    VALUES ('negative_plan_price', 'price_positive'),
           ('negative_payment_amount', 'amount_positive'),
           ('negative_ai_context_length', 'context_length_positive'),
           ('negative_document_word_count', 'word_count_positive'),
           ('user_last_login_before_created', 'ck_user_account_last_login_after_created'),
           ('document_last_modified_before_created', 'ck_document_metadata_modified_after_created'),
           ('subscription_end_not_after_start', 'ck_subscription_dates_order'),
           ('subscription_renewal_before_start', 'ck_subscription_renewal_after_start'),
           ('invalid_plan_price_currency_code', 'ck_plan_price_currency_code_format'),
           ('invalid_payment_currency_code', 'ck_payment_currency_code_format')
)
SELECT check_name, count(row_key) AS offending_rows
FROM checks
LEFT JOIN check_rule_violations USING (rule_name)
GROUP BY ALL
UNION ALL
SELECT 'subscription_renewal_in_the_past', count(*) FILTER (next_renewal < TIMESTAMP '2025-06-20')
FROM user_subscription
