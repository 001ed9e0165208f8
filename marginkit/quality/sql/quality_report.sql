-- uses: all_quality_checks
SELECT * FROM all_quality_checks WHERE offending_rows > 0 ORDER BY check_name
