SELECT 'mart_failure_forecast' AS table_name, 3 * count(component) AS row_count
FROM (SELECT component FROM {{fault_series}} GROUP BY ALL HAVING count(ds) >= 6)
