-- uses: monthly_user_profitability
SELECT user_account_id, count(*) AS active_months,
       CAST(min(month_ref) AS DATE) AS first_month, CAST(max(month_ref) AS DATE) AS last_month,
       CAST(sum(m.subscription_revenue) AS DECIMAL(20, 2)) AS subscription_revenue,
       CAST(sum(estimated_ad_revenue) AS DECIMAL(20, 4)) AS ad_revenue,
       CAST(sum(m.subscription_revenue + estimated_ad_revenue) AS DECIMAL(20, 4)) AS total_revenue,
       CAST(sum(estimated_ai_cost) AS DECIMAL(20, 4)) AS ai_cost,
       CAST(0.10 * count(*) AS DECIMAL(20, 4)) AS baseline_cost,
       CAST(sum(estimated_ai_cost + 0.10) AS DECIMAL(20, 4)) AS total_cost,
       CAST(sum(estimated_profit) AS DECIMAL(20, 4)) AS profit
FROM monthly_user_profitability m
WHERE user_account_id IS NOT NULL
GROUP BY user_account_id
