-- uses: monthly_subscription_revenue_by_user, monthly_ad_revenue_by_user, monthly_ai_cost_by_user
WITH parts AS (
    SELECT *, user_account_id IS NOT NULL AS has_user
    FROM (FROM monthly_subscription_revenue_by_user
          UNION ALL BY NAME FROM monthly_ad_revenue_by_user
          UNION ALL BY NAME FROM monthly_ai_cost_by_user)
), sums AS (
    SELECT user_account_id, month_ref,
           coalesce(sum(subscription_revenue) FILTER (has_user), 0) AS paid,
           coalesce(sum(estimated_ad_revenue) FILTER (has_user), 0) AS ads,
           coalesce(sum(estimated_ai_cost) FILTER (has_user), 0) AS ai
    FROM parts
    GROUP BY ALL
)
SELECT user_account_id, month_ref, CAST(paid AS DECIMAL(20, 2)) AS subscription_revenue,
       CAST(ads AS DECIMAL(18, 4)) AS estimated_ad_revenue,
       CAST(ai AS DECIMAL(12, 4)) AS estimated_ai_cost,
       CAST(0.10 AS DECIMAL(18, 4)) AS baseline_cost,
       CAST(paid + ads - ai - 0.10 AS DECIMAL(12, 4)) AS estimated_profit
FROM sums
