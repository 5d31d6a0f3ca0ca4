SELECT 'raw_vehicles' AS table_name, count(*) AS row_count FROM raw_vehicles
UNION ALL SELECT 'raw_fault_codes', count(*) FROM raw_fault_codes
UNION ALL SELECT 'raw_repair_logs', count(*) FROM raw_repair_logs
UNION ALL SELECT 'raw_telemetry', count(*) FROM raw_telemetry
