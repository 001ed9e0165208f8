WITH active AS (
    SELECT *, min(day) OVER (PARTITION BY user_account_id) AS first_day
    FROM (SELECT user_account_id, CAST(created_date AS DATE) AS day FROM document_metadata
          UNION SELECT user_account_id, CAST(request_time AS DATE) FROM ai_request
          UNION SELECT user_account_id, CAST(impression_date AS DATE) FROM ad_impression)
    WHERE user_account_id IS NOT NULL
), calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS today
    FROM active
)
SELECT today AS activity_date, count(DISTINCT user_account_id) FILTER (day = today) AS daily_users,
       count(DISTINCT user_account_id) FILTER (day >= today - 6) AS weekly_users,
       count(DISTINCT user_account_id) AS monthly_users,
       count(DISTINCT user_account_id) FILTER (first_day = today) AS new_users,
       daily_users / nullif(monthly_users, 0) AS stickiness
FROM calendar
LEFT JOIN active ON day BETWEEN today - 29 AND today
GROUP BY today
