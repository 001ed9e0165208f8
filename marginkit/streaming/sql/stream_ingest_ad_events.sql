WITH judged AS (
    SELECT e.*, username IS NOT NULL AND event_type IN ('impression', 'click') AS accepted
    FROM (SELECT DISTINCT * FROM ad_impression) e
    LEFT JOIN user_account USING (user_account_id)
)
SELECT CAST(impression_date AS DATE) AS event_date,
       count(*) FILTER (accepted AND event_type = 'impression') AS impressions,
       count(*) FILTER (accepted AND event_type = 'click') AS clicks,
       count(*) FILTER (NOT accepted) AS rejected_events,
       CAST(0.004 * impressions AS DECIMAL(20, 4)) AS ad_revenue
FROM judged
GROUP BY 1
