SELECT *
FROM {{_faults}}
WHERE fault_id IS NOT NULL
  AND vehicle_id IS NOT NULL
  AND severity IN ('critical', 'high', 'medium', 'low')
