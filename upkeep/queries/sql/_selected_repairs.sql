-- The repairs under the dashboard's default filter.
SELECT * FROM {{_repairs}} WHERE component IN (SELECT component FROM raw_fault_codes)
