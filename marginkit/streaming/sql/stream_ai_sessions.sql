-- uses: costed_requests
WITH gaps AS (
    SELECT *,
           lag(request_time) OVER (PARTITION BY user_account_id ORDER BY request_time) AS previous
    FROM costed_requests
    WHERE user_account_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (request_time > previous + INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_account_id ORDER BY request_time) AS session_number
    FROM gaps
)
SELECT user_account_id, min(request_time) AS session_start, max(request_time) AS session_end,
       count(*) AS requests, count(DISTINCT document_metadata_id) AS documents,
       CAST(sum(cost) AS DECIMAL(20, 5)) AS ai_cost
FROM numbered
GROUP BY user_account_id, session_number
