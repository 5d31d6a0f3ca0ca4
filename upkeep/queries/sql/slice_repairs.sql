SELECT * EXCLUDE (loaded_at)
FROM raw_repair_logs
WHERE component IN ('traction_battery', 'charge_inlet', 'drive_inverter')
