SELECT vehicle_id, component, period_month,
       count(*) AS fault_count,
       count(*) FILTER (severity = 'critical') AS critical_count,
       count(*) FILTER (resolved) AS resolved_count,
       avg(if(NOT resolved, 100, 0))::DECIMAL(28, 9)::DECIMAL(5, 2) AS failure_rate_pct
FROM {{_faults}}
GROUP BY ALL
