SELECT fault.fault_id, fault.vehicle_id, fault.component, fault.severity, occurred_at,
       count(repair_id) AS repairs,
       min(repair_start) AS first_repair_start,
       min(epoch_us(repair_start) - epoch_us(occurred_at)) / 3.6e9 AS response_hours
FROM raw_fault_codes AS fault
LEFT JOIN raw_repair_logs AS repair
       ON repair.fault_id = fault.fault_id AND repair_start >= occurred_at
WHERE fault.severity IN ('critical', 'high') AND occurred_at IS NOT NULL
GROUP BY ALL
