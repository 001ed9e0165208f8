-- uses: costed_requests
WITH RECURSIVE used AS (
    SELECT user_account_id, month_ref, count(*) AS n
    FROM costed_requests
    WHERE user_account_id IS NOT NULL
    GROUP BY ALL
), replay(user_account_id, month_ref, last_month, offered) AS (
    SELECT user_account_id, min(month_ref), max(month_ref), CAST(20 AS BIGINT) FROM used GROUP BY 1
    UNION ALL
    SELECT user_account_id, CAST(month_ref + INTERVAL 1 MONTH AS DATE), last_month,
           greatest(least(offered, 60) - coalesce(n, 0), 0) + 20
    FROM replay
    LEFT JOIN used USING (user_account_id, month_ref)
    WHERE month_ref < last_month
)
SELECT user_account_id, month_ref, coalesce(n, 0) AS requests,
       least(offered, 60) AS opening_credits,
       greatest(requests - opening_credits, 0) AS overage_requests,
       greatest(opening_credits - requests, 0) AS closing_credits,
       offered - opening_credits AS expired_credits
FROM replay
LEFT JOIN used USING (user_account_id, month_ref)
