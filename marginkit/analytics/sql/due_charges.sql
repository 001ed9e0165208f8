-- The charges of every priced subscription that are due by 2025-06-20.
WITH numbered AS (
    SELECT *, unnest(range(date_diff('month', plan_start_date, TIMESTAMP '2025-06-20') + 1)) AS i
    FROM user_subscription
    JOIN plan_price USING (plan_price_id)
)
SELECT subscription_id, plan_id, CAST(i + 1 AS INT) AS charge_number,
       plan_start_date + to_months(i * if(billing_interval = 'monthly', 1, 12)) AS due_date,
       price AS amount, currency_code
FROM numbered
WHERE due_date <= TIMESTAMP '2025-06-20' AND (i = 0 OR due_date < plan_end_date)
