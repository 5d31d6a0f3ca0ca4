SELECT 'mart_mttr' AS table_name, count(*) AS row_count FROM {{mart_mttr}}
UNION ALL SELECT 'mart_failure_rates', count(*) FROM {{mart_failure_rates}}
UNION ALL SELECT 'mart_vehicle_health', count(*) FROM {{mart_vehicle_health}}
UNION ALL SELECT 'mart_anomaly_alerts', count(*) FROM {{mart_anomaly_alerts}}
