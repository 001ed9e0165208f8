-- uses: collected_payments, monthly_revenue_by_plan, monthly_user_profitability
WITH cash AS (SELECT month_ref, sum(amount) AS paid FROM collected_payments GROUP BY ALL),
plans AS (SELECT month_ref, sum(gross_revenue) AS seen FROM monthly_revenue_by_plan GROUP BY ALL),
users AS (
    SELECT month_ref, sum(subscription_revenue) AS seen FROM monthly_user_profitability GROUP BY ALL
)
SELECT cash.month_ref, CAST(paid AS DECIMAL(20, 2)) AS collected,
       CAST(coalesce(plans.seen, 0) AS DECIMAL(20, 2)) AS by_plan,
       CAST(coalesce(users.seen, 0) AS DECIMAL(20, 2)) AS by_user,
       CAST(collected - by_plan AS DECIMAL(20, 2)) AS missing_from_plans,
       CAST(collected - by_user AS DECIMAL(20, 2)) AS missing_from_users
FROM cash
LEFT JOIN plans ON plans.month_ref = cash.month_ref
LEFT JOIN users ON users.month_ref = cash.month_ref
