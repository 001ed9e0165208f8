WITH live AS (
    SELECT user_account_id, subscription_id AS id, plan_start_date AS since, plan_end_date AS until
    FROM user_subscription
    WHERE plan_status IN ('active', 'past_due')
)
SELECT user_account_id, a.id AS first_subscription_id, b.id AS second_subscription_id,
       greatest(a.since, b.since) AS overlap_start, least(a.until, b.until) AS overlap_end
FROM live a
JOIN live b USING (user_account_id)
WHERE a.id < b.id AND a.since < b.until AND b.since < a.until
