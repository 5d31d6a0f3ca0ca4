WITH views (model_name, layer, row_count) AS (
    SELECT 'stg_vehicles', 'staging', count(*) FROM {{stg_vehicles}}
    UNION ALL SELECT 'stg_fault_codes', 'staging', count(*) FROM {{stg_fault_codes}}
    UNION ALL SELECT 'stg_repair_logs', 'staging', count(*) FROM {{stg_repair_logs}}
    UNION ALL SELECT 'stg_telemetry', 'staging', count(*) FROM {{stg_telemetry}}
    UNION ALL SELECT 'int_vehicle_faults', 'intermediate', count(*) FROM {{int_vehicle_faults}}
    UNION ALL SELECT 'int_repair_enriched', 'intermediate', count(*) FROM {{int_repair_enriched}}
)
SELECT model_name, layer, 'view' AS stored_as, row_count FROM views
UNION ALL
SELECT table_name, 'marts', 'table', row_count FROM {{_mart_sizes}}
