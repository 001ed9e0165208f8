-- uses: costed_requests
WITH accounts AS (
    SELECT user_account_id, count(ai_request_id) AS n, coalesce(sum(cost), 0) AS cost
    FROM user_account
    LEFT JOIN costed_requests USING (user_account_id)
    GROUP BY ALL
), buckets AS (
    SELECT (CAST(1 AS BIGINT) << i) // 2 AS bucket_min, (CAST(1 AS BIGINT) << i) - 1 AS bucket_max
    FROM range(62) AS bits(i)
)
SELECT bucket_min, bucket_max, count(*) AS users, CAST(sum(n) AS BIGINT) AS requests,
       CAST(sum(cost) AS DECIMAL(20, 5)) AS ai_cost,
       count(*) / (SELECT count(*) FROM user_account) AS user_share
FROM accounts
JOIN buckets ON n BETWEEN bucket_min AND bucket_max
GROUP BY bucket_min, bucket_max
