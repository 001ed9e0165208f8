-- uses: subscription_enriched
SELECT subscription_id, user_account_id, plan_name, feature_id, feature_name, daily_limit,
       monthly_limit
FROM subscription_enriched
JOIN plan_feature USING (plan_id)
JOIN feature USING (feature_id)
WHERE is_enabled AND plan_status = 'active'
  AND plan_start_date <= TIMESTAMP '2025-06-20' AND TIMESTAMP '2025-06-20' < plan_end_date
