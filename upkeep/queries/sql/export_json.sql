SELECT * EXCLUDE (loaded_at) FROM raw_repair_logs
