-- uses: subscription_enriched
-- Every account on every first of a month through 2025-06-01, with its subscription in force.
WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(t)), TIMESTAMP '2025-06-01',
                                  INTERVAL 1 MONTH)) AS snapshot
    FROM (SELECT created_date AS t FROM user_account
          UNION ALL SELECT plan_start_date FROM subscription_enriched)
), grid AS (
    SELECT user_account_id, created_date, unnest((SELECT list(snapshot) FROM calendar)) AS snapshot
    FROM user_account
)
SELECT grid.*, plan_name, price, billing_interval
FROM grid
LEFT JOIN subscription_enriched s
  ON s.user_account_id = grid.user_account_id
 AND plan_start_date <= snapshot AND snapshot < plan_end_date
QUALIFY row_number() OVER (PARTITION BY grid.user_account_id, snapshot
                           ORDER BY plan_start_date DESC, subscription_id DESC) = 1
