WITH events (table_name, id, vehicle_id, event_time, details) AS (
    SELECT 'raw_fault_codes', fault_id, vehicle_id, occurred_at,
           [fault_code, component, description, severity, odometer_at_fault_km::TEXT,
            resolved::TEXT]
    FROM raw_fault_codes
    UNION ALL
    SELECT 'raw_repair_logs', repair_id, vehicle_id, repair_start,
           [fault_id, component, severity, technician_id, service_center, root_cause,
            (repair_end, mttr_hours, parts_replaced, parts_cost_usd, labor_hours, labor_cost_usd,
             warranty_claim)::TEXT]
    FROM raw_repair_logs
    UNION ALL
    SELECT 'raw_telemetry', telemetry_id, vehicle_id, recorded_at,
           [ota_version,
            (battery_soh_pct, battery_temp_c, motor_temp_c, odometer_km, charge_cycles,
             avg_regen_efficiency_pct, ota_update_pending, hvac_hours)::TEXT]
    FROM raw_telemetry
)
SELECT table_name, vehicle_id, event_time,
       min(id) AS first_id, max(id) AS last_id, count(*) AS copies
FROM events
WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY table_name, vehicle_id, event_time, details
HAVING count(*) > 1
