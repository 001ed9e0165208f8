WITH entries AS (
    SELECT *, 'start' AS change_type FROM user_subscription
    UNION ALL BY NAME
    SELECT DISTINCT * FROM subscription_change
    WHERE subscription_id IS NOT NULL AND change_type IN ('insert', 'update', 'delete')
)
SELECT subscription_id,
       CAST(count(*) FILTER (change_type != 'delete') OVER in_order AS INT) AS version_number,
       change_id, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current, user_account_id, plan_price_id, plan_start_date,
       plan_end_date, next_renewal, plan_status
FROM entries
WINDOW in_order AS (PARTITION BY subscription_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY change_type != 'delete'
