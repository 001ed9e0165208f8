-- uses: monthly_user_profitability, subscription_enriched
-- Each user-month with the plan of the last subscription to start before it ends, or null.
SELECT m.* REPLACE (CAST(m.month_ref AS DATE) AS month_ref), s.plan_name
FROM monthly_user_profitability m
LEFT JOIN subscription_enriched s
  ON s.user_account_id = m.user_account_id AND s.plan_start_date < m.month_ref + INTERVAL 1 MONTH
QUALIFY row_number() OVER (PARTITION BY m.user_account_id, m.month_ref
                           ORDER BY s.plan_start_date DESC, s.subscription_id DESC) = 1
