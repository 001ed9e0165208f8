-- uses: costed_requests
WITH placed AS (
    SELECT (user_account_id, month_ref) AS user_month, cost,
           row_number() OVER (PARTITION BY user_account_id, month_ref
                              ORDER BY request_time, ai_request_id) AS place
    FROM costed_requests
    WHERE user_account_id IS NOT NULL
)
SELECT allowance, count(DISTINCT user_month) AS user_months,
       count(DISTINCT user_month) FILTER (place > allowance) AS user_months_over,
       CAST(sum(if(place <= allowance, cost, 0)) AS DECIMAL(20, 5)) AS included_cost,
       count(*) FILTER (place > allowance) AS overage_requests,
       CAST(sum(if(place > allowance, cost, 0)) AS DECIMAL(20, 5)) AS overage_cost,
       included_cost / user_months + 0.10 AS break_even_fee,
       overage_cost / nullif(overage_requests, 0) AS break_even_overage_price
FROM (SELECT *, unnest([0, 5, 10, 25, 50, 100, 250, 1000]) AS allowance FROM placed)
GROUP BY allowance
