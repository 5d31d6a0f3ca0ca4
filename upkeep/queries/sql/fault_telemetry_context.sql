WITH snapshots AS (
    SELECT *
    FROM {{_valid_telemetry}}
    WHERE recorded_at IS NOT NULL
    QUALIFY telemetry_id = max(telemetry_id) OVER (PARTITION BY vehicle_id, recorded_at)
)
SELECT fault_id, fault.vehicle_id, component, severity, occurred_at,
       telemetry_id, recorded_at, battery_soh_pct, battery_temp_c, motor_temp_c, ota_version
FROM {{_valid_faults}} AS fault
ASOF LEFT JOIN snapshots ON fault.vehicle_id = snapshots.vehicle_id AND occurred_at >= recorded_at
