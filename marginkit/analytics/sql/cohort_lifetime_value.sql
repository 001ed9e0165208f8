-- uses: monthly_user_profitability
WITH followed AS (
    SELECT user_account_id, CAST(date_trunc('month', created_date) AS DATE) AS signup_month,
           unnest(range(date_diff('month', created_date, DATE '2025-06-01') + 1)) AS i
    FROM user_account
), months AS (
    SELECT signup_month, CAST(i AS INT) AS months_since, count(*) AS accounts,
           CAST(coalesce(sum(subscription_revenue + estimated_ad_revenue), 0) AS DECIMAL(20, 4))
               AS revenue,
           CAST(coalesce(sum(estimated_profit), 0) AS DECIMAL(20, 4)) AS profit
    FROM followed f
    LEFT JOIN monthly_user_profitability m
      ON m.user_account_id = f.user_account_id AND month_ref = signup_month + to_months(i)
    GROUP BY 1, 2
)
SELECT *, sum(profit) OVER (PARTITION BY signup_month ORDER BY months_since) / accounts
              AS value_per_account
FROM months
