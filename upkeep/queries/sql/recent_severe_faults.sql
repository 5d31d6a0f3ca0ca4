SELECT (row_number() OVER (ORDER BY fault.occurred_at DESC NULLS LAST, fault_id))::INTEGER
           AS rank_no,
       strftime(fault.occurred_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS occurred_at,
       vehicle_id, component, fault_code, description, severity, resolved
FROM raw_fault_codes AS fault
WHERE severity IN ('critical', 'high')
ORDER BY rank_no
LIMIT 20
