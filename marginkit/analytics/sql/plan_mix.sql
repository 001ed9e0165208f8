-- uses: subscription_enriched
WITH latest AS (
    FROM subscription_enriched
    WHERE plan_start_date <= TIMESTAMP '2025-06-20'
    QUALIFY row_number() OVER (PARTITION BY user_account_id
                               ORDER BY plan_start_date DESC, subscription_id DESC) = 1
)
SELECT plan_name, billing_interval, count(*) AS users,
       count(*) FILTER (plan_end_date > TIMESTAMP '2025-06-20') AS current_users,
       count(*) / sum(count(*)) OVER () AS user_share
FROM latest
GROUP BY plan_name, billing_interval
