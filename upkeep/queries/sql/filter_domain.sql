SELECT DISTINCT component,
       (SELECT min(occurred_at AT TIME ZONE 'UTC')::DATE FROM raw_fault_codes) AS first_date,
       (SELECT max(occurred_at AT TIME ZONE 'UTC')::DATE FROM raw_fault_codes) AS last_date
FROM raw_fault_codes
WHERE component IS NOT NULL
ORDER BY component
