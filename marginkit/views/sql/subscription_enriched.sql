-- Every subscription whose account, price and plan exist.
SELECT subscription_id, user_account_id, username, email, plan_status, plan_start_date,
       plan_end_date, next_renewal, plan_price_id, price, currency_code, billing_interval,
       plan_id, plan_name
FROM service_plan
JOIN plan_price USING (plan_id)
JOIN user_subscription USING (plan_price_id)
JOIN user_account USING (user_account_id)
