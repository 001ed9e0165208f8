SELECT user_account_id, count(*) AS subscriptions,
       count(*) FILTER (plan_status = 'active') AS active_subscriptions,
       min(plan_start_date) AS first_start, max(plan_end_date) AS last_end
FROM user_subscription
GROUP BY ALL
HAVING subscriptions > 1
