-- uses: subscription_enriched
WITH latest AS (
    FROM subscription_enriched
    QUALIFY row_number() OVER (
        PARTITION BY user_account_id ORDER BY plan_start_date DESC, subscription_id DESC) = 1
), periods AS (
    SELECT user_account_id, CAST(n AS INTEGER) AS period_number, subscription_id, plan_id,
           billing_interval, if(billing_interval = 'monthly', 1, 12) AS months,
           next_renewal + to_months((period_number - 1) * months) AS since,
           next_renewal + to_months(period_number * months) AS until
    FROM latest JOIN service_plan USING (plan_id), range(1, 6) numbers(n)
    WHERE plan_status = 'active' AND is_active
      AND next_renewal > plan_start_date AND next_renewal >= '2025-06-20'
)
SELECT user_account_id, period_number, subscription_id AS renewed_subscription_id,
       since AS plan_start_date, until AS plan_end_date, plan_price_id,
       if(price > 0, price, NULL) AS amount, if(price > 0, currency_code, NULL) AS currency_code
FROM periods JOIN plan_price USING (plan_id, billing_interval)
WHERE since < '2025-09-20' AND is_enabled AND effective_date <= since
QUALIFY row_number() OVER (
    PARTITION BY user_account_id, period_number
    ORDER BY effective_date DESC, plan_price_id DESC) = 1
