-- uses: subscription_enriched
SELECT CAST(date_trunc('month', plan_end_date) AS DATE) AS month_ref, plan_name, billing_interval,
       count(*) AS subscriptions, count(*) FILTER (plan_status = 'canceled') AS canceled,
       count(*) FILTER (plan_status = 'past_due') AS past_due,
       canceled / subscriptions AS churn_rate
FROM subscription_enriched
GROUP BY 1, 2, 3
