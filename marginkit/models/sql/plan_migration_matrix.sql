-- uses: account_snapshots
WITH states AS (
    SELECT coalesce(plan_name, '(none)') AS state,
           lead(state) OVER (PARTITION BY user_account_id ORDER BY snapshot) AS next_state
    FROM account_snapshots
    WHERE snapshot >= created_date
)
SELECT state, next_state, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM states
WHERE next_state IS NOT NULL
GROUP BY state, next_state
