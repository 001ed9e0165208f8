-- uses: collected_payments
WITH first_step AS (
    SELECT user_account_id AS who, a.created_date AS signed_up,
           (SELECT min(d.created_date) FROM document_metadata d
            WHERE d.user_account_id = a.user_account_id AND d.created_date >= a.created_date)
               AS wrote_at
    FROM user_account a
), second_step AS (
    SELECT *, (SELECT min(payment_date)
               FROM collected_payments JOIN user_subscription USING (subscription_id)
               WHERE user_account_id = who AND amount > 0 AND payment_date >= wrote_at) AS paid_at
    FROM first_step
), third_step AS (
    SELECT *, (SELECT min(request_time) FROM ai_request
               WHERE user_account_id = who AND request_time >= paid_at) AS used_at,
           CAST((epoch_us(paid_at) - epoch_us(signed_up)) // 86400000000 AS INT) AS waited
    FROM second_step
)
SELECT CAST(date_trunc('month', signed_up) AS DATE) AS signup_month, count(*) AS accounts,
       count(wrote_at) AS wrote, count(paid_at) AS paid, count(used_at) AS used_ai,
       list(waited ORDER BY waited NULLS LAST)[(count(waited) + 1) // 2] AS median_days_to_pay
FROM third_step
GROUP BY 1
