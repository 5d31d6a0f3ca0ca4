SELECT * EXCLUDE (loaded_at) RENAME (model AS vehicle_model)
FROM raw_vehicles
WHERE vehicle_id IS NOT NULL
