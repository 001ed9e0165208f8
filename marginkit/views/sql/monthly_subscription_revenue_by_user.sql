-- uses: collected_payments
SELECT user_account_id, CAST(month_ref AS TIMESTAMP) AS month_ref,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS subscription_revenue
FROM collected_payments
JOIN user_subscription USING (subscription_id)
GROUP BY ALL
