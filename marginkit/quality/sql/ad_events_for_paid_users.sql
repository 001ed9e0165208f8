SELECT DISTINCT ad_impression_id, subscription_id, user_account_id, event_type, impression_date,
       plan_name
FROM ad_impression
JOIN user_subscription USING (user_account_id)
JOIN plan_price USING (plan_price_id)
JOIN service_plan USING (plan_id)
WHERE lower(plan_name) != 'free' AND impression_date BETWEEN plan_start_date AND plan_end_date
