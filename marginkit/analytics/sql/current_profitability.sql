-- uses: monthly_user_profitability
-- DuckDB divides decimals as doubles, so the margin is rounded in integer arithmetic.
WITH recent AS (
    SELECT *, CAST(subscription_revenue + estimated_ad_revenue AS DECIMAL(12, 4)) AS total_revenue,
           CAST(estimated_profit * 10000 AS HUGEINT) AS p,
           CAST(total_revenue * 10000 AS HUGEINT) AS r
    FROM monthly_user_profitability
    WHERE month_ref >= DATE '2025-04-01'
)
SELECT CAST(month_ref AS DATE) AS month_ref, user_account_id, username, email, subscription_revenue,
       estimated_ad_revenue, total_revenue, estimated_ai_cost, baseline_cost, estimated_profit,
       CAST(sign(p * r) * CAST((20000 * abs(p) + abs(r)) // nullif(2 * abs(r), 0) AS BIGINT) * 0.01
            AS DECIMAL(18, 2)) AS profit_margin_pct
FROM recent
JOIN user_account USING (user_account_id)
ORDER BY month_ref DESC, estimated_profit DESC, user_account_id
