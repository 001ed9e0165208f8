-- uses: subscription_enriched, monthly_ad_revenue_by_user
WITH touched AS (
    SELECT user_account_id,
           unnest(range(date_trunc('month', plan_start_date), plan_end_date, INTERVAL 1 MONTH))
               AS month_ref
    FROM subscription_enriched
    WHERE lower(plan_name) = 'free' AND plan_start_date < plan_end_date
), free AS (
    SELECT month_ref, count(*) AS users, count(*) FILTER (impressions > 0) AS reached
    FROM (SELECT DISTINCT * FROM touched)
    LEFT JOIN monthly_ad_revenue_by_user USING (user_account_id, month_ref)
    GROUP BY ALL
), ads AS (
    SELECT month_ref, sum(estimated_ad_revenue) AS earned
    FROM monthly_ad_revenue_by_user
    GROUP BY ALL
)
SELECT CAST(month_ref AS DATE) AS month_ref, coalesce(users, 0) AS free_users,
       coalesce(reached, 0) AS reached_users,
       CAST(free_users * 0.65 * 0.20 AS DECIMAL(20, 4)) AS expected_revenue,
       CAST(coalesce(earned, 0) AS DECIMAL(20, 4)) AS actual_revenue,
       CAST(actual_revenue - expected_revenue AS DECIMAL(20, 4)) AS revenue_gap
FROM free
FULL JOIN ads USING (month_ref)
