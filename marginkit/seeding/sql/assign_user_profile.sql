WITH ranked AS (
    SELECT user_account_id, row_number() OVER (ORDER BY user_account_id) AS account_rank,
           count(*) OVER () AS n
    FROM user_account
)
SELECT user_account_id, account_rank,
       CASE WHEN 100 * account_rank <= 50 * n THEN 'light'
            WHEN 100 * account_rank <= 85 * n THEN 'moderate' ELSE 'heavy' END AS usage_segment,
       CASE WHEN 100 * account_rank <= 80 * n THEN 'free'
            WHEN 100 * account_rank <= 95 * n THEN 'pro_monthly' ELSE 'pro_yearly' END AS plan_tier
FROM ranked
