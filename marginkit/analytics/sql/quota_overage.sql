-- uses: costed_requests, subscription_enriched
WITH governed AS (
    SELECT r.*, plan_id,
           (SELECT min(feature_id) FROM feature WHERE feature_name = 'assist_' || request_type)
               AS feature_id
    FROM costed_requests r
    JOIN subscription_enriched s
      ON s.user_account_id = r.user_account_id
     AND request_time BETWEEN plan_start_date AND plan_end_date
    QUALIFY row_number() OVER (PARTITION BY ai_request_id
                               ORDER BY plan_start_date DESC, subscription_id DESC) = 1
), entitled AS (
    FROM governed LEFT JOIN plan_feature USING (plan_id, feature_id) WHERE feature_id IS NOT NULL
), periods AS (
    SELECT *, 'day' AS period_type, CAST(request_time AS DATE) AS period_start, daily_limit AS cap
    FROM entitled
    UNION ALL
    SELECT *, 'month', month_ref, monthly_limit FROM entitled
), counted AS (
    SELECT user_account_id, plan_id, request_type, period_type, period_start, count(*) AS requests,
           CASE WHEN is_enabled IS NOT TRUE OR cap < 0 THEN 0 ELSE cap END AS allowed
    FROM periods
    GROUP BY ALL
)
SELECT *, requests - allowed AS excess_requests FROM counted WHERE requests > allowed
