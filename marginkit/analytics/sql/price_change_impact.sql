-- uses: subscription_enriched
WITH listed AS (
    FROM plan_price WHERE plan_id IS NOT NULL
    QUALIFY plan_price_id = max(plan_price_id) OVER (
        PARTITION BY plan_id, billing_interval, effective_date)
), changes AS (
    SELECT plan_price_id, plan_id, billing_interval, effective_date,
           lag(price) OVER history AS old_price, price AS new_price,
           lag(effective_date) OVER history AS since,
           lead(effective_date, 1, TIMESTAMP 'infinity') OVER history AS until
    FROM listed
    WINDOW history AS (PARTITION BY plan_id, billing_interval ORDER BY effective_date)
    QUALIFY old_price != new_price
), decisions AS (
    SELECT DISTINCT user_account_id, plan_id, billing_interval, plan_end_date AS due, EXISTS (
        FROM subscription_enriched other
        WHERE (other.user_account_id, other.plan_id) = (own.user_account_id, own.plan_id)
          AND other.plan_start_date <= own.plan_end_date AND other.plan_end_date > own.plan_end_date
    ) AS renewed
    FROM subscription_enriched own
    WHERE plan_end_date > plan_start_date AND plan_end_date < '2025-06-20'
), counted AS (
    SELECT c.* EXCLUDE (since, until),
           count(*) FILTER (due < effective_date) AS due_before,
           count(*) FILTER (due < effective_date AND renewed) AS renewed_before,
           count(*) FILTER (due >= effective_date) AS due_after,
           count(*) FILTER (due >= effective_date AND renewed) AS renewed_after
    FROM changes c LEFT JOIN decisions d
      ON c.plan_id = d.plan_id AND c.billing_interval = d.billing_interval
     AND due >= since AND due < until
    GROUP BY ALL
)
SELECT *, renewed_before / nullif(due_before, 0) AS rate_before,
       renewed_after / nullif(due_after, 0) AS rate_after,
       CASE WHEN old_price > 0 AND new_price > 0 AND rate_before > 0 AND rate_before < 1
                 AND rate_after > 0 AND rate_after < 1
            THEN ln(ln(rate_after) / ln(rate_before)) / ln(new_price / old_price)
       END AS price_sensitivity
FROM counted
