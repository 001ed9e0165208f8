-- uses: due_charges
SELECT subscription_id, charge_number, due_date, amount, currency_code
FROM due_charges
JOIN service_plan USING (plan_id)
WHERE plan_name = 'Pro'
