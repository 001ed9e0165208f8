-- Each succeeded payment once, with its month.
SELECT DISTINCT *, CAST(date_trunc('month', payment_date) AS DATE) AS month_ref
FROM payment
WHERE payment_status = 'succeeded'
