-- uses: costed_requests
WITH running AS (
    SELECT *, count(*) OVER in_order AS requests_so_far,
           CAST(sum(cost) OVER in_order AS DECIMAL(20, 5)) AS cost_so_far
    FROM costed_requests
    WHERE user_account_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_account_id, month_ref
                        ORDER BY request_time, ai_request_id)
)
SELECT user_account_id, month_ref, budget, ai_request_id, request_time, requests_so_far, cost_so_far
FROM (SELECT *, CAST(unnest([1.00, 5.00, 13.99]) AS DECIMAL(10, 2)) AS budget FROM running)
WHERE cost_so_far >= budget
QUALIFY row_number() OVER (PARTITION BY user_account_id, month_ref, budget
                           ORDER BY requests_so_far) = 1
