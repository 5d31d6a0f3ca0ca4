-- The faults under the dashboard's default filter.
SELECT *
FROM {{_faults}}
WHERE component IS NOT NULL
  AND occurred_at IS NOT NULL
  AND severity IN ('critical', 'high', 'medium', 'low')
