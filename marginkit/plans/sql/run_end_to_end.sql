-- uses: rejected_rows, collected_payments, costed_requests
-- DuckDB divides decimals as doubles, so the margin is rounded in integer arithmetic.
WITH events AS (
    SELECT 'payment' AS table_name, payment_id || '' AS row_key, user_account_id, month_ref,
           amount AS paid, 0 AS earned, 0 AS spent
    FROM collected_payments JOIN user_subscription USING (subscription_id)
    UNION SELECT 'ai_request', ai_request_id, user_account_id, month_ref, 0, 0, cost
          FROM costed_requests
    UNION SELECT 'ad_impression', ad_impression_id, user_account_id,
                 CAST(date_trunc('month', impression_date) AS DATE),
                 0, if(event_type = 'impression', 0.004, 0), 0
          FROM ad_impression
), months AS (
    SELECT month_ref, user_account_id, username, email,
           CAST(sum(paid) AS DECIMAL(20, 2)) AS subscription_revenue,
           CAST(sum(earned) AS DECIMAL(18, 4)) AS estimated_ad_revenue,
           CAST(sum(paid + earned) AS DECIMAL(12, 4)) AS total_revenue,
           CAST(round(sum(spent), 4) AS DECIMAL(12, 4)) AS estimated_ai_cost,
           CAST(0.10 AS DECIMAL(18, 4)) AS baseline_cost,
           CAST(total_revenue - estimated_ai_cost - 0.10 AS DECIMAL(12, 4)) AS estimated_profit,
           CAST(estimated_profit * 10000 AS HUGEINT) AS p,
           CAST(total_revenue * 10000 AS HUGEINT) AS r
    FROM events
    ANTI JOIN rejected_rows USING (table_name, row_key)
    JOIN user_account USING (user_account_id)
    WHERE month_ref >= DATE '2025-04-01'
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (p, r),
       CAST(sign(p * r) * CAST((20000 * abs(p) + abs(r)) // nullif(2 * abs(r), 0) AS BIGINT) * 0.01
            AS DECIMAL(18, 2)) AS profit_margin_pct
FROM months
ORDER BY month_ref DESC, estimated_profit DESC, user_account_id
