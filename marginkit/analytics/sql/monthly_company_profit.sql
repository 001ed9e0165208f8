-- uses: monthly_user_profitability
WITH calendar AS (
    SELECT unnest(generate_series(min(month_ref), max(month_ref), INTERVAL 1 MONTH)) AS month_ref
    FROM monthly_user_profitability
), sums AS (
    SELECT month_ref, coalesce(sum(subscription_revenue + estimated_ad_revenue), 0) AS earned,
           coalesce(sum(estimated_ai_cost), 0) AS spent
    FROM calendar
    LEFT JOIN monthly_user_profitability USING (month_ref)
    GROUP BY month_ref
), months AS (
    SELECT *, (SELECT count(*) FROM user_account
               WHERE created_date < month_ref + INTERVAL 1 MONTH) AS accounts
    FROM sums
)
SELECT CAST(month_ref AS DATE) AS month_ref, accounts, CAST(earned AS DECIMAL(20, 4)) AS revenue,
       CAST(spent AS DECIMAL(20, 4)) AS ai_cost,
       CAST(0.10 * accounts AS DECIMAL(20, 4)) AS baseline_cost,
       CAST(25000 AS DECIMAL(20, 4)) AS fixed_cost,
       CAST(revenue - ai_cost - baseline_cost - fixed_cost AS DECIMAL(20, 4)) AS profit,
       CAST(sum(profit) OVER (ORDER BY month_ref) AS DECIMAL(20, 4)) AS cumulative_profit
FROM months
