-- uses: attributed_user_months, monthly_ai_cost_by_user
WITH paid AS (
    SELECT m.month_ref, coalesce(total_requests, 0) AS n, m.estimated_ai_cost + 0.10 AS spent
    FROM attributed_user_months m
    LEFT JOIN monthly_ai_cost_by_user USING (user_account_id, month_ref)
    WHERE lower(plan_name) != 'free'
), billed AS (
    SELECT *, 'flat' AS scenario, 0 AS extra, 13.99 AS bill FROM paid
    UNION ALL SELECT *, 'large_bundle', greatest(n - 50, 0) AS extra, 11.99 + 0.10 * extra FROM paid
    UNION ALL SELECT *, 'small_bundle', greatest(n - 10, 0) AS extra, 8.99 + 0.15 * extra FROM paid
    UNION ALL SELECT *, 'metered', n, 5.99 + 0.20 * n FROM paid
)
SELECT scenario, month_ref, count(*) AS user_months, CAST(sum(extra) AS BIGINT) AS overage_requests,
       CAST(sum(bill) AS DECIMAL(20, 4)) AS revenue, CAST(sum(spent) AS DECIMAL(20, 4)) AS cost,
       CAST(sum(bill - spent) AS DECIMAL(20, 4)) AS profit,
       count(*) FILTER (bill < spent) AS loss_making_users
FROM billed
GROUP BY scenario, month_ref
