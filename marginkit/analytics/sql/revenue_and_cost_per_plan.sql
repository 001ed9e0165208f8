-- uses: attributed_user_months
SELECT month_ref, coalesce(m.plan_name, 'Unattributed') AS plan_name, count(*) AS users,
       CAST(sum(m.subscription_revenue) AS DECIMAL(20, 2)) AS subscription_revenue,
       CAST(sum(estimated_ad_revenue) AS DECIMAL(20, 4)) AS ad_revenue,
       CAST(sum(estimated_ai_cost) AS DECIMAL(20, 4)) AS ai_cost,
       CAST(sum(m.baseline_cost) AS DECIMAL(20, 4)) AS baseline_cost,
       CAST(sum(estimated_profit) AS DECIMAL(20, 4)) AS profit,
       sum(m.subscription_revenue + estimated_ad_revenue) / count(*) AS revenue_per_user,
       sum(estimated_ai_cost + m.baseline_cost) / count(*) AS cost_per_user
FROM attributed_user_months m
GROUP BY 1, 2
