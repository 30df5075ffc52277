-- The failing checks of the quality report.
SELECT model, check_name, column_name, failures
FROM quality_report
WHERE failures > 0
