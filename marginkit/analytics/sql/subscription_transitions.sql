-- uses: subscription_enriched
SELECT subscription_id, user_account_id, plan_start_date, plan_name,
       CAST(price * if(billing_interval = 'monthly', 12, 1) AS DECIMAL(20, 2)) AS annual_price,
       lag(subscription_id) OVER in_order AS previous_subscription_id,
       lag(plan_name) OVER in_order AS previous_plan_name,
       CASE sign(annual_price - lag(annual_price) OVER in_order)
            WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' WHEN 0 THEN 'renewal'
            ELSE 'new' END AS transition,
       plan_status = 'canceled' AS is_canceled
FROM subscription_enriched
WINDOW in_order AS (PARTITION BY user_account_id ORDER BY plan_start_date, subscription_id)
