SELECT * FROM {{telemetry_monthly}}
