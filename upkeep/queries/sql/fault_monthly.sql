SELECT vehicle_id, period_month,
       count(*) AS total_faults,
       count(*) FILTER (severity = 'critical') AS critical_faults
FROM {{_valid_faults}}
GROUP BY ALL
