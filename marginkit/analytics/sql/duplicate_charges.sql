-- uses: collected_payments
SELECT payment_id, subscription_id, amount, currency_code, payment_date,
       lag(payment_id) OVER same_charge AS previous_payment_id
FROM collected_payments
WHERE subscription_id IS NOT NULL AND amount > 0
WINDOW same_charge AS (PARTITION BY subscription_id, amount, currency_code
                       ORDER BY payment_date, payment_id)
QUALIFY payment_date <= lag(payment_date) OVER same_charge + INTERVAL 1 DAY
