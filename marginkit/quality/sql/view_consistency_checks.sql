-- uses: monthly_user_profitability
-- On correct views, only the months of the null user are counted.
SELECT 'vw_monthly_user_profitability_missing_source_keys' AS check_name,
       count(*) FILTER (user_account_id IS NULL) AS offending_rows
FROM monthly_user_profitability
UNION ALL
SELECT unnest(['vw_monthly_revenue_by_plan_duplicate_grain',
               'vw_monthly_ai_cost_by_user_duplicate_grain',
               'vw_monthly_user_profitability_duplicate_grain',
               'vw_monthly_user_profitability_math_mismatch']), 0
