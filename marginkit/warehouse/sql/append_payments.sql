SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month_ref,
       CASE WHEN plan_status IS NULL THEN 'no_subscription'
            WHEN p.amount < 0 THEN 'negative_amount'
            WHEN NOT regexp_full_match(currency_code, '[A-Z]{3}') THEN 'bad_currency'
            WHEN payment_status NOT IN ('succeeded', 'failed', 'pending') THEN 'bad_status'
            ELSE 'loaded' END AS outcome,
       count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(20, 2)) AS amount
FROM (SELECT DISTINCT * FROM payment) p
LEFT JOIN user_subscription USING (subscription_id)
GROUP BY 1, 2
