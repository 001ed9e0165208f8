-- uses: subscription_version_history
SELECT subscription_id, user_account_id, plan_price_id, plan_start_date, plan_end_date,
       next_renewal, plan_status, change_id AS last_change_id
FROM subscription_version_history
WHERE is_current
