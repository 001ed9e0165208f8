-- uses: costed_requests
WITH words AS (SELECT user_account_id, sum(word_count) AS n FROM document_metadata GROUP BY ALL),
context AS (SELECT user_account_id, sum(context_length) AS n FROM costed_requests GROUP BY ALL),
scored AS (
    SELECT user_account_id, CAST(coalesce(words.n, 0) AS BIGINT) AS total_words,
           CAST(coalesce(context.n, 0) AS BIGINT) AS total_context_length,
           total_words + total_context_length AS usage_score
    FROM user_account
    LEFT JOIN words USING (user_account_id)
    LEFT JOIN context USING (user_account_id)
)
-- A score is at or below a cut-off exactly if too few accounts score lower to reach the share.
SELECT *, CASE WHEN 100 * (rank() OVER by_score - 1) < 50 * count(*) OVER () THEN 'light'
               WHEN 100 * (rank() OVER by_score - 1) < 85 * count(*) OVER () THEN 'moderate'
               ELSE 'heavy' END AS usage_segment
FROM scored
WINDOW by_score AS (ORDER BY usage_score)
