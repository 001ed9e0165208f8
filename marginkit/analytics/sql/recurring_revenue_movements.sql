-- uses: account_snapshots, subscription_enriched
WITH valued AS (
    SELECT snapshot, greatest(price * if(billing_interval = 'monthly', 12, 1), 0) AS is_now,
           coalesce(lag(is_now) OVER (PARTITION BY user_account_id ORDER BY snapshot), 0) AS was
    FROM account_snapshots
    WHERE snapshot >= (SELECT date_trunc('month', min(plan_start_date)) FROM subscription_enriched)
)
SELECT CAST(snapshot AS DATE) AS snapshot_date, count(*) FILTER (is_now > 0) AS paying_users,
       CAST(sum(is_now) AS DECIMAL(20, 2)) AS arr,
       CAST(sum(if(was = 0, is_now, 0)) AS DECIMAL(20, 2)) AS new_arr,
       CAST(sum(if(was > 0, greatest(is_now - was, 0), 0)) AS DECIMAL(20, 2)) AS expansion_arr,
       CAST(sum(if(is_now > 0, greatest(was - is_now, 0), 0)) AS DECIMAL(20, 2)) AS contraction_arr,
       CAST(sum(if(is_now = 0, was, 0)) AS DECIMAL(20, 2)) AS churned_arr
FROM valued
GROUP BY snapshot
