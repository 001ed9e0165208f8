-- uses: costed_requests
SELECT month_ref, request_type, count(*) AS requests, count(DISTINCT user_account_id) AS users,
       CAST(sum(context_length) AS BIGINT) AS total_context_length,
       CAST(sum(cost) AS DECIMAL(20, 5)) AS ai_cost,
       count(*) / sum(count(*)) OVER (PARTITION BY month_ref) AS request_share
FROM costed_requests
GROUP BY month_ref, request_type
