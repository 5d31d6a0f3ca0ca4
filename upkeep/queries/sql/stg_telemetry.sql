SELECT * EXCLUDE (loaded_at, period_month) RENAME (avg_regen_efficiency_pct AS regen_efficiency_pct)
FROM {{_valid_telemetry}}
