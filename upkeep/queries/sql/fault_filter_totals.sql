SELECT component, severity, period_month,
       count(*) AS faults,
       count(*) FILTER (severity = 'critical') AS critical_faults,
       count(*) FILTER (resolved) AS resolved_faults,
       count(DISTINCT vehicle_id) AS vehicles
FROM {{_selected_faults}}
GROUP BY CUBE (component, severity, period_month)
HAVING count(*) > 0
