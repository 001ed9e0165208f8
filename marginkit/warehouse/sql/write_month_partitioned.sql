WITH events(table_name, id, owner, happened) AS (
    SELECT 'payment', payment_id, subscription_id, payment_date FROM payment
    UNION SELECT 'ai_request', ai_request_id, user_account_id, request_time FROM ai_request
    UNION SELECT 'ad_impression', ad_impression_id, user_account_id, impression_date
          FROM ad_impression
)
SELECT table_name, CAST(date_trunc('month', happened) AS DATE) AS month_ref, count(*) AS row_count,
       count(DISTINCT owner) AS distinct_keys, min(happened) AS first_time,
       max(happened) AS last_time
FROM events
GROUP BY ALL
