-- uses: account_snapshots, costed_requests
WITH states AS (
    SELECT user_account_id, snapshot AS month_ref, plan_name,
           lead(plan_name) OVER (PARTITION BY user_account_id ORDER BY snapshot) AS next_plan
    FROM account_snapshots
), paid AS (
    SELECT plan_name, coalesce(lower(next_plan), 'free') = 'free' AS lapsed,
           count(ai_request_id) AS n, coalesce(sum(cost), 0) AS spent
    FROM states
    LEFT JOIN costed_requests USING (user_account_id, month_ref)
    WHERE lower(plan_name) != 'free' AND month_ref < DATE '2025-06-01'
    GROUP BY user_account_id, month_ref, plan_name, next_plan
)
SELECT plan_name, CAST(if(n = 0, 0, 2 ** floor(log2(n + 0.5))) AS BIGINT) AS min_requests,
       count(*) AS user_months, count(*) FILTER (lapsed) AS lapses,
       CAST(sum(spent) AS DECIMAL(20, 5)) AS ai_cost, lapses / user_months AS churn_rate
FROM paid
GROUP BY 1, 2
