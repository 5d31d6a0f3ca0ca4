WITH counted (table_name, finding) AS (
    SELECT 'raw_fault_codes', unnest([
        ('fault_id', 'not_null', count(*) - count(fault_id)),
        ('fault_id', 'unique', count(fault_id) FILTER (copies > 1)),
        ('vehicle_id', 'not_null', count(*) - count(vehicle_id)),
        ('severity', 'accepted_values',
         count(*) FILTER (severity NOT IN ('critical', 'high', 'medium', 'low'))),
        ('odometer_at_fault_km', 'range', count(*) FILTER (odometer_at_fault_km < 0)),
        ('*', 'row_count', if(count(*) BETWEEN 1000 AND 20000, 0, 1))
    ])
    FROM (SELECT *, count(*) OVER (PARTITION BY fault_id) AS copies FROM raw_fault_codes)
    UNION ALL
    SELECT 'raw_repair_logs', unnest([
        ('repair_id', 'not_null', count(*) - count(repair_id)),
        ('repair_id', 'unique', count(repair_id) FILTER (copies > 1)),
        ('mttr_hours', 'range', count(*) FILTER (mttr_hours NOT BETWEEN 0.01 AND 1000)),
        ('parts_cost_usd', 'range', count(*) FILTER (parts_cost_usd < 0)),
        ('root_cause', 'accepted_values', count(*) FILTER (root_cause NOT IN (
            'manufacturing_defect', 'wear_and_tear', 'software_bug', 'user_error', 'environmental',
            'unknown'
        )))
    ])
    FROM (SELECT *, count(*) OVER (PARTITION BY repair_id) AS copies FROM raw_repair_logs)
    UNION ALL
    SELECT 'raw_telemetry', unnest([
        ('telemetry_id', 'not_null', count(*) - count(telemetry_id)),
        ('battery_soh_pct', 'range', count(*) FILTER (battery_soh_pct NOT BETWEEN 0 AND 100)),
        ('battery_temp_c', 'range', count(*) FILTER (battery_temp_c NOT BETWEEN -20 AND 80)),
        ('avg_regen_efficiency_pct', 'range',
         count(*) FILTER (avg_regen_efficiency_pct NOT BETWEEN 0 AND 100))
    ])
    FROM raw_telemetry
)
SELECT table_name, finding[1] AS column_name, finding[2] AS rule, finding[3] AS violations,
       violations = 0 AS passed
FROM counted
