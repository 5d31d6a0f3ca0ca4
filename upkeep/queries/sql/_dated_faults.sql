SELECT * FROM {{_valid_faults}} WHERE component IS NOT NULL AND occurred_at IS NOT NULL
