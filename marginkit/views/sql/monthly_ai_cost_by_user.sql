-- uses: costed_requests
SELECT user_account_id, CAST(month_ref AS TIMESTAMP) AS month_ref, count(*) AS total_requests,
       CAST(sum(context_length) AS BIGINT) AS total_context_length,
       CAST(round(sum(cost), 4) AS DECIMAL(12, 4)) AS estimated_ai_cost
FROM costed_requests
GROUP BY ALL
