-- Each AI request once, with its month and exact cost.
SELECT DISTINCT *,
       CAST(date_trunc('month', request_time) AS DATE) AS month_ref,
       CAST(0.01 + 0.00001 * context_length AS DECIMAL(20, 5)) AS cost
FROM ai_request
