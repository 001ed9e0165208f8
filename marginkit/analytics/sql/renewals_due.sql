-- uses: subscription_enriched
SELECT subscription_id, user_account_id, email, plan_name, billing_interval, price, currency_code,
       next_renewal,
       CAST(CAST(next_renewal AS DATE) - DATE '2025-06-20' AS INT) AS days_until_renewal
FROM subscription_enriched
WHERE plan_status = 'active' AND days_until_renewal BETWEEN 0 AND 29
