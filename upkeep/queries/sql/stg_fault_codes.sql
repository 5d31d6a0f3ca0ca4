SELECT * EXCLUDE (loaded_at, period_month)
         RENAME (description AS fault_description, resolved AS is_resolved)
FROM {{_valid_faults}}
