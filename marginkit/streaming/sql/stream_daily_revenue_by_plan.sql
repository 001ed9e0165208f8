SELECT CAST(payment_date AS DATE) AS payment_day,
       coalesce(service_plan.plan_name, 'Unattributed') AS plan_name, p.currency_code,
       count(*) AS attempts, count(*) FILTER (payment_status = 'succeeded') AS succeeded_payments,
       count(*) FILTER (payment_status = 'failed') AS failed_payments,
       CAST(sum(if(payment_status = 'succeeded', amount, 0)) AS DECIMAL(20, 2)) AS gross_revenue
FROM (SELECT DISTINCT * FROM payment) p
LEFT JOIN user_subscription USING (subscription_id)
LEFT JOIN plan_price USING (plan_price_id)
LEFT JOIN service_plan USING (plan_id)
GROUP BY 1, 2, 3
