WITH judged AS (
    SELECT p.*, unnest([
        CASE WHEN payment_date NOT BETWEEN plan_start_date AND plan_end_date
             THEN 'payment_outside_subscription_period' END,
        CASE WHEN p.currency_code != plan_price.currency_code
             THEN 'payment_currency_mismatch_plan_currency' END]) AS check_name
    FROM payment p
    JOIN user_subscription USING (subscription_id)
    LEFT JOIN plan_price USING (plan_price_id)
)
SELECT DISTINCT check_name, payment_id, subscription_id, payment_date, amount, currency_code
FROM judged
WHERE check_name IS NOT NULL
