-- An impression earns 0.004; any other event only makes its month appear.
SELECT user_account_id, CAST(date_trunc('month', impression_date) AS TIMESTAMP) AS month_ref,
       CAST(count_if(event_type = 'impression') AS BIGINT) AS impressions,
       CAST(impressions * 0.004 AS DECIMAL(18, 4)) AS estimated_ad_revenue
FROM (SELECT DISTINCT * FROM ad_impression)
GROUP BY user_account_id, month_ref
