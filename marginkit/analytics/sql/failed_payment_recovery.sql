WITH settled AS (
    SELECT *, row_number() OVER in_order AS place, lag(payment_status) OVER in_order AS previous
    FROM (SELECT DISTINCT * FROM payment)
    WHERE subscription_id IS NOT NULL AND payment_status IN ('failed', 'succeeded')
    WINDOW in_order AS (PARTITION BY subscription_id ORDER BY payment_date, payment_id)
), sizes AS (SELECT subscription_id, count(*) AS n FROM settled GROUP BY ALL)
SELECT f.subscription_id, f.payment_id AS first_payment_id, f.payment_date AS first_failed_at,
       f.amount AS amount_at_risk, coalesce(s.place, n + 1) - f.place AS failed_attempts,
       s.payment_id AS recovery_payment_id, s.payment_date AS recovered_at,
       s.amount AS recovered_amount
FROM settled f
JOIN sizes USING (subscription_id)
ASOF LEFT JOIN (FROM settled WHERE payment_status = 'succeeded') s
  ON s.subscription_id = f.subscription_id AND f.place < s.place
WHERE f.payment_status = 'failed' AND f.previous IS DISTINCT FROM 'failed'
