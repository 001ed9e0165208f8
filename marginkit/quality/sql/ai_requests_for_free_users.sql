-- uses: costed_requests
SELECT ai_request_id, subscription_id, user_account_id, request_time, cost AS request_cost
FROM costed_requests
JOIN user_subscription USING (user_account_id)
JOIN plan_price USING (plan_price_id)
JOIN service_plan USING (plan_id)
WHERE lower(plan_name) = 'free' AND request_time BETWEEN plan_start_date AND plan_end_date
