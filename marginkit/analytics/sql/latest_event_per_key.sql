WITH events(table_name, owner_id, event_kind, event_id, event_time) AS (
    SELECT 'payment', subscription_id, payment_status, payment_id, payment_date FROM payment
    UNION
    SELECT 'ai_request', user_account_id, request_type, ai_request_id, request_time FROM ai_request
    UNION
    SELECT 'ad_impression', user_account_id, event_type, ad_impression_id, impression_date
    FROM ad_impression
)
SELECT *
FROM events
WHERE owner_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY table_name, owner_id, CASE WHEN table_name = 'ad_impression' THEN event_kind END
    ORDER BY event_time DESC, event_id DESC) = 1
