SELECT nullif(COLUMNS('_id$|fault_code|component|description|severity'), ''),
       occurred_at, odometer_at_fault_km, resolved
FROM raw_fault_codes
