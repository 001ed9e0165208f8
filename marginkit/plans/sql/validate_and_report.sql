-- uses: quality_report, current_profitability
SELECT 'profitability' AS section, strftime(month_ref, '%Y-%m') AS item, count(*) AS row_count,
       CAST(sum(total_revenue) AS DECIMAL(20, 4)) AS revenue,
       CAST(sum(estimated_profit) AS DECIMAL(20, 4)) AS profit
FROM current_profitability
GROUP BY month_ref
UNION ALL
SELECT 'quality', check_name, offending_rows, NULL, NULL FROM quality_report
