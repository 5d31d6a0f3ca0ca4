WITH checked (table_name, record_id, broken) AS (
    SELECT 'raw_vehicles', vehicle_id, unnest([
        if(vehicle_id IS NULL, 'vehicle_id not_null', NULL),
        if(model IS NULL, 'model not_null', NULL)
    ]) FROM raw_vehicles
    UNION ALL
    SELECT 'raw_fault_codes', fault_id, unnest([
        if(fault_id IS NULL, 'fault_id not_null', NULL),
        if(vehicle_id IS NULL, 'vehicle_id not_null', NULL),
        if(severity IS NULL, 'severity not_null', NULL),
        if(occurred_at IS NULL, 'occurred_at not_null', NULL),
        if(severity NOT IN ('critical', 'high', 'medium', 'low'), 'severity accepted_values', NULL)
    ]) FROM raw_fault_codes
    UNION ALL
    SELECT 'raw_repair_logs', repair_id, unnest([
        if(repair_id IS NULL, 'repair_id not_null', NULL),
        if(vehicle_id IS NULL, 'vehicle_id not_null', NULL),
        if(repair_start IS NULL, 'repair_start not_null', NULL),
        if(mttr_hours IS NULL, 'mttr_hours not_null', NULL),
        if(mttr_hours <= 0, 'mttr_hours positive', NULL),
        if(repair_end <= repair_start, 'repair_end after_start', NULL)
    ]) FROM raw_repair_logs
    UNION ALL
    SELECT 'raw_telemetry', telemetry_id, unnest([
        if(telemetry_id IS NULL, 'telemetry_id not_null', NULL),
        if(vehicle_id IS NULL, 'vehicle_id not_null', NULL),
        if(battery_soh_pct IS NULL, 'battery_soh_pct not_null', NULL),
        if(battery_soh_pct NOT BETWEEN 0 AND 100, 'battery_soh_pct range', NULL)
    ]) FROM raw_telemetry
)
SELECT table_name, record_id,
       split_part(broken, ' ', 1) AS column_name,
       split_part(broken, ' ', 2) AS rule
FROM checked
WHERE broken IS NOT NULL
