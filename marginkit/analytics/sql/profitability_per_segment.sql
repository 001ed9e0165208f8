-- uses: usage_segments, revenue_and_cost_per_user
-- DuckDB divides decimals as doubles, so the margin is rounded in integer arithmetic.
WITH segments AS (
    SELECT usage_segment, count(*) AS users, count(active_months) AS active_users,
           count(*) FILTER (u.profit < 0) AS loss_making_users,
           CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(20, 4)) AS revenue,
           CAST(coalesce(sum(total_cost), 0) AS DECIMAL(20, 4)) AS cost,
           CAST(coalesce(sum(u.profit), 0) AS DECIMAL(20, 4)) AS profit
    FROM usage_segments
    LEFT JOIN revenue_and_cost_per_user u USING (user_account_id)
    GROUP BY usage_segment
), scaled AS (
    SELECT *, CAST(profit * 10000 AS HUGEINT) AS p, CAST(revenue * 10000 AS HUGEINT) AS r
    FROM segments
)
SELECT * EXCLUDE (p, r),
       CAST(sign(p * r) * CAST((20000 * abs(p) + abs(r)) // nullif(2 * abs(r), 0) AS BIGINT) * 0.01
            AS DECIMAL(18, 2)) AS profit_margin_pct
FROM scaled
