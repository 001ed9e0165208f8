SELECT payment_id, payment_date, amount, own.plan_price_id AS subscribed_price_id,
       listed.plan_price_id AS list_price_id, listed.price AS list_price,
       CAST(amount - listed.price AS DECIMAL(20, 2)) AS price_difference
FROM payment
JOIN user_subscription USING (subscription_id)
JOIN plan_price own USING (plan_price_id)
LEFT JOIN plan_price listed
  ON listed.plan_id = own.plan_id AND listed.billing_interval = own.billing_interval
 AND listed.effective_date <= payment_date
QUALIFY row_number() OVER (PARTITION BY payment_id
                           ORDER BY listed.effective_date DESC, listed.plan_price_id DESC) = 1
