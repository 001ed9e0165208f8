-- uses: check_rule_violations
WITH checks(check_name, rule_name) AS (
    VALUES ('plan_feature_negative_limits', 'ck_plan_feature_limits_nonnegative'),
           ('plan_feature_disabled_with_limits', 'ck_plan_feature_disabled_has_no_limits')
), products AS (
    SELECT count(*) FILTER (is_enabled) AS on_sale
    FROM plan_price
    GROUP BY plan_id, billing_interval
), subscribed AS (
    FROM user_subscription
    JOIN plan_price USING (plan_price_id)
    LEFT JOIN service_plan USING (plan_id)
)
SELECT check_name, count(row_key) AS offending_rows
FROM checks
LEFT JOIN check_rule_violations USING (rule_name)
GROUP BY ALL
UNION ALL
SELECT 'multiple_enabled_plan_price_per_interval', count(*) FILTER (on_sale > 1) FROM products
UNION ALL
SELECT 'subscription_on_disabled_plan_price', count(*) FILTER (NOT is_enabled) FROM subscribed
UNION ALL
SELECT 'subscription_on_inactive_plan', count(*) FILTER (NOT is_active) FROM subscribed
