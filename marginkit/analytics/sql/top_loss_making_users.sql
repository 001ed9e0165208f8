-- uses: attributed_user_months
WITH losses AS (
    SELECT * REPLACE (coalesce(plan_name, 'Unattributed') AS plan_name)
    FROM attributed_user_months
    WHERE user_account_id IS NOT NULL AND estimated_profit < 0
)
SELECT month_ref, plan_name,
       CAST(row_number() OVER (PARTITION BY month_ref, plan_name
                               ORDER BY estimated_profit, user_account_id) AS INT) AS loss_rank,
       user_account_id,
       CAST(subscription_revenue + estimated_ad_revenue AS DECIMAL(20, 4)) AS total_revenue,
       estimated_ai_cost, estimated_profit
FROM losses
QUALIFY loss_rank <= 10
