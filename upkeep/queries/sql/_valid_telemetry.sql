SELECT * FROM {{_telemetry}} WHERE telemetry_id IS NOT NULL AND battery_soh_pct BETWEEN 0 AND 100
