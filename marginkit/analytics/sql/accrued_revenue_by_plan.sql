-- uses: collected_payments
WITH paid AS (
    SELECT month_ref, plan_name, cash.currency_code, CAST(amount * 100 AS BIGINT) AS cents,
           if(billing_interval = 'monthly', 1, 12) AS n
    FROM collected_payments cash
    JOIN user_subscription USING (subscription_id)
    JOIN plan_price USING (plan_price_id)
    JOIN service_plan USING (plan_id)
), months AS (
    SELECT CAST(month_ref + to_months(i) AS DATE) AS month_ref, plan_name, currency_code,
           CAST(sum(if(i = 0, cents, 0) * 0.01) AS DECIMAL(20, 2)) AS cash_collected,
           CAST(sum((cents // n + if(i = n - 1, cents % n, 0)) * 0.01) AS DECIMAL(20, 2))
               AS earned_revenue
    FROM (SELECT *, unnest(range(n)) AS i FROM paid)
    GROUP BY 1, 2, 3
)
SELECT *, CAST(sum(cash_collected - earned_revenue)
               OVER (PARTITION BY plan_name, currency_code ORDER BY month_ref)
               AS DECIMAL(20, 2)) AS deferred_balance
FROM months
