-- uses: rejected_rows
WITH rejected AS MATERIALIZED (SELECT table_name || ' ' || row_key FROM rejected_rows),
accounts AS (FROM user_account WHERE 'user_account ' || user_account_id NOT IN (FROM rejected)),
prices AS (FROM plan_price WHERE 'plan_price ' || plan_price_id NOT IN (FROM rejected)),
payments AS (FROM payment WHERE 'payment ' || payment_id NOT IN (FROM rejected)),
loaded AS (
    FROM user_subscription WHERE 'user_subscription ' || subscription_id NOT IN (FROM rejected)
), judged AS (
    SELECT DISTINCT *, coalesce(subscription_id IS NOT NULL AND CASE
        WHEN change_type = 'delete'
        THEN subscription_id NOT IN (SELECT subscription_id FROM payments)
        WHEN change_type IN ('insert', 'update')
        THEN user_account_id IN (SELECT user_account_id FROM accounts)
             AND plan_price_id IN (SELECT plan_price_id FROM prices)
             AND plan_end_date > plan_start_date AND next_renewal >= plan_start_date
             AND plan_status IN ('active', 'canceled', 'past_due')
    END, false) AS is_accepted
    FROM subscription_change
), winners AS (
    FROM (FROM judged WHERE is_accepted UNION ALL BY NAME FROM loaded)
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT subscription_id, user_account_id, plan_price_id, plan_name, plan_status, plan_start_date,
       plan_end_date, next_renewal, change_id AS last_change_id,
       (SELECT count(*) FROM judged j
        WHERE j.subscription_id = winners.subscription_id AND NOT j.is_accepted) AS refused_changes
FROM winners JOIN prices USING (plan_price_id) JOIN service_plan USING (plan_id)
WHERE change_type IS DISTINCT FROM 'delete'
