-- uses: collected_payments
SELECT CAST(month_ref AS TIMESTAMP) AS month_ref, plan_name, billing_interval, cash.currency_code,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS gross_revenue, count(*) AS payment_count
FROM collected_payments cash
JOIN user_subscription USING (subscription_id)
JOIN plan_price USING (plan_price_id)
JOIN service_plan USING (plan_id)
GROUP BY ALL
