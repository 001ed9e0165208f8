-- uses: subscription_enriched, monthly_user_profitability
WITH members AS (
    SELECT user_account_id, plan_name,
           CAST(date_trunc('month', plan_start_date) AS DATE) AS cohort_month
    FROM subscription_enriched
    QUALIFY row_number() OVER (PARTITION BY user_account_id
                               ORDER BY plan_start_date, subscription_id) = 1
), followed AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, DATE '2025-06-01') + 1)) AS i
    FROM members
)
SELECT cohort_month, plan_name, CAST(i AS INT) AS months_since, count(*) AS cohort_users,
       count(month_ref) AS retained_users, retained_users / cohort_users AS retention_rate
FROM followed f
LEFT JOIN monthly_user_profitability m
  ON m.user_account_id = f.user_account_id AND month_ref = cohort_month + to_months(i)
GROUP BY 1, 2, 3
