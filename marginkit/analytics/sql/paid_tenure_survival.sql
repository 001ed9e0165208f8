-- uses: subscription_enriched
WITH paid AS (
    SELECT user_account_id AS who, subscription_id AS id, plan_name, plan_start_date AS since,
           plan_end_date AS until
    FROM subscription_enriched
    WHERE lower(plan_name) != 'free' AND since < TIMESTAMP '2025-06-20' AND until > since
), openings AS (
    FROM paid p
    WHERE NOT EXISTS (FROM paid o WHERE o.who = p.who AND o.until >= p.since
                      AND (o.since < p.since OR (o.since = p.since AND o.id < p.id)))
), closings AS (
    FROM paid p
    WHERE NOT EXISTS (FROM paid o WHERE o.who = p.who AND o.since <= p.until AND o.until > p.until)
), spells AS (
    SELECT o.id, o.plan_name, o.since, least(min(c.until), TIMESTAMP '2025-06-20') AS stop
    FROM openings o
    JOIN closings c ON c.who = o.who AND c.until > o.since
    GROUP BY ALL
), tenures AS (
    SELECT plan_name, CAST((epoch_us(stop) - epoch_us(since)) // 86400000000 AS INT) AS tenure_days,
           count(*) FILTER (stop < TIMESTAMP '2025-06-20') AS ended, count(*) - ended AS censored
    FROM spells
    GROUP BY 1, 2
), risks AS (
    SELECT plan_name, tenure_days,
           CAST(sum(ended + censored) OVER (PARTITION BY plan_name ORDER BY tenure_days DESC)
                AS BIGINT) AS at_risk,
           ended, censored
    FROM tenures
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan_name ORDER BY tenure_days)
              AS survival
FROM risks
