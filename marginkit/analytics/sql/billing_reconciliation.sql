-- uses: due_charges, collected_payments
WITH due AS (SELECT subscription_id, count(*) AS n FROM due_charges GROUP BY ALL),
cash AS (
    SELECT subscription_id, sum(amount) AS paid
    FROM collected_payments
    WHERE payment_date <= TIMESTAMP '2025-06-20'
    GROUP BY ALL
)
SELECT subscription_id, user_account_id, coalesce(n, 0) AS charges_due,
       CAST(charges_due * price AS DECIMAL(20, 2)) AS amount_due,
       CAST(coalesce(paid, 0) AS DECIMAL(20, 2)) AS amount_collected,
       CAST(amount_due - amount_collected AS DECIMAL(20, 2)) AS balance,
       CASE WHEN balance = 0 THEN 'settled' WHEN balance < 0 THEN 'overpaid'
            WHEN amount_collected <= 0 THEN 'unpaid' ELSE 'underpaid' END AS billing_state
FROM user_subscription
JOIN plan_price USING (plan_price_id)
LEFT JOIN due USING (subscription_id)
LEFT JOIN cash USING (subscription_id)
WHERE price > 0
