WITH wanted(prerequisite, plan_name, billing_interval) AS (
    VALUES ('free_monthly_price', 'Free', 'monthly'), ('pro_monthly_price', 'Pro', 'monthly'),
           ('pro_yearly_price', 'Pro', 'yearly')
), counts AS (
    SELECT prerequisite, count(*) FILTER (is_enabled) AS matching_rows
    FROM wanted
    LEFT JOIN (FROM plan_price JOIN service_plan USING (plan_id))
    USING (plan_name, billing_interval)
    GROUP BY ALL
    UNION ALL SELECT 'free_plan', count(*) FROM service_plan WHERE plan_name = 'Free'
    UNION ALL SELECT 'users', count(*) FROM user_account
    UNION ALL SELECT 'document_settings', count(*) FROM document_setting
)
SELECT *, matching_rows > 0 AS is_met FROM counts
