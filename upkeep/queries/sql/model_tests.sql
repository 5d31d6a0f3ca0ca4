WITH tested (table_name, column_name, contents, further_rules) AS (
    SELECT 'raw_vehicles', 'vehicle_id', list(vehicle_id), ['unique'] FROM raw_vehicles
    UNION ALL SELECT 'raw_vehicles', 'vin', list(vin), ['unique'] FROM raw_vehicles
    UNION ALL SELECT 'raw_fault_codes', 'fault_id', list(fault_id), ['unique'] FROM raw_fault_codes
    UNION ALL SELECT 'raw_fault_codes', 'vehicle_id', list(vehicle_id), [] FROM raw_fault_codes
    UNION ALL SELECT 'raw_fault_codes', 'severity', list(severity), ['accepted_values']
              FROM raw_fault_codes
    UNION ALL SELECT 'raw_repair_logs', 'repair_id', list(repair_id), ['unique']
              FROM raw_repair_logs
    UNION ALL SELECT 'raw_repair_logs', 'vehicle_id', list(vehicle_id), [] FROM raw_repair_logs
    UNION ALL SELECT 'raw_telemetry', 'telemetry_id', list(telemetry_id), ['unique']
              FROM raw_telemetry
    UNION ALL SELECT 'raw_telemetry', 'vehicle_id', list(vehicle_id), [] FROM raw_telemetry
    UNION ALL SELECT 'stg_vehicles', 'vehicle_id', list(vehicle_id), ['unique']
              FROM {{stg_vehicles}}
    UNION ALL SELECT 'stg_vehicles', 'vin', list(vin), ['unique'] FROM {{stg_vehicles}}
    UNION ALL SELECT 'stg_fault_codes', 'fault_id', list(fault_id), ['unique']
              FROM {{stg_fault_codes}}
    UNION ALL SELECT 'stg_fault_codes', 'vehicle_id', list(vehicle_id), [] FROM {{stg_fault_codes}}
    UNION ALL SELECT 'stg_fault_codes', 'is_resolved', list(is_resolved::TEXT), []
              FROM {{stg_fault_codes}}
    UNION ALL SELECT 'stg_repair_logs', 'repair_id', list(repair_id), ['unique']
              FROM {{stg_repair_logs}}
    UNION ALL SELECT 'stg_repair_logs', 'mttr_hours', list(mttr_hours::TEXT), []
              FROM {{stg_repair_logs}}
    UNION ALL SELECT 'stg_telemetry', 'telemetry_id', list(telemetry_id), ['unique']
              FROM {{stg_telemetry}}
    UNION ALL SELECT 'stg_telemetry', 'battery_soh_pct', list(battery_soh_pct::TEXT), []
              FROM {{stg_telemetry}}
    UNION ALL SELECT 'int_vehicle_faults', 'fault_id', list(fault_id), ['unique']
              FROM {{int_vehicle_faults}}
    UNION ALL SELECT 'int_repair_enriched', 'repair_id', list(repair_id), ['unique']
              FROM {{int_repair_enriched}}
    UNION ALL SELECT 'mart_mttr', 'component', list(component), [] FROM {{mart_mttr}}
    UNION ALL SELECT 'mart_anomaly_alerts', 'vehicle_id', list(vehicle_id), []
              FROM {{mart_anomaly_alerts}}
),
tests AS (SELECT *, unnest(['not_null'] || further_rules) AS rule FROM tested),
counted (table_name, column_name, rule, violations) AS (
    SELECT table_name, column_name, rule,
           (SELECT coalesce(sum(copies), 0)::BIGINT
            FROM (SELECT item, count(*) AS copies FROM unnest(contents) AS items (item) GROUP BY 1)
            WHERE CASE rule WHEN 'not_null' THEN item IS NULL
                            WHEN 'unique' THEN item IS NOT NULL AND copies > 1
                            ELSE item NOT IN ('critical', 'high', 'medium', 'low') END)
    FROM tests
    UNION ALL
    SELECT 'stg_fault_codes', 'severity', 'accepted_values', count(*)
    FROM {{stg_fault_codes}}
    WHERE severity NOT IN ('critical', 'high', 'medium', 'low')
    UNION ALL
    SELECT 'mart_anomaly_alerts', 'alert_level', 'accepted_values', count(*)
    FROM {{mart_anomaly_alerts}}
    WHERE alert_level NOT IN ('critical', 'warning')
)
SELECT *, violations = 0 AS passed FROM counted
