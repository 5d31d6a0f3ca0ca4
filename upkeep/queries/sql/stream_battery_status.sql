SELECT vehicle_id,
       recorded_at AS last_recorded_at,
       battery_soh_pct,
       battery_soh_pct < 80 AS is_degraded,
       count(*) FILTER (battery_soh_pct < 80) OVER vehicle AS readings_below,
       min(recorded_at) FILTER (battery_soh_pct < 80) OVER vehicle AS first_below_at
FROM {{_valid_telemetry}}
WHERE vehicle_id IS NOT NULL AND recorded_at IS NOT NULL
WINDOW vehicle AS (PARTITION BY vehicle_id)
QUALIFY row_number() OVER (vehicle ORDER BY recorded_at DESC, telemetry_id DESC) = 1
