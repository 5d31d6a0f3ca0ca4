SELECT * EXCLUDE (loaded_at)
FROM raw_fault_codes
WHERE component IN ('traction_battery', 'charge_inlet', 'drive_inverter')
  AND severity IN ('critical', 'high')
  AND occurred_at AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
