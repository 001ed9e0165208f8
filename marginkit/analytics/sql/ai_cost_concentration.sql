-- uses: costed_requests
WITH users AS (
    SELECT user_account_id, CAST(sum(cost) AS DECIMAL(20, 5)) AS ai_cost
    FROM costed_requests
    WHERE user_account_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS cost_rank,
       CAST(sum(ai_cost) OVER ranked AS DECIMAL(20, 5)) AS cumulative_cost,
       cumulative_cost / nullif(sum(ai_cost) OVER (), 0) AS cumulative_cost_share,
       cost_rank / count(*) OVER () AS cumulative_user_share
FROM users
WINDOW ranked AS (ORDER BY ai_cost DESC, user_account_id)
