SELECT vehicle_id, vehicle_model, fleet_id, component, fault_month AS period_month,
       count(*) AS total_faults,
       count(*) FILTER (severity = 'critical') AS critical_faults,
       count(*) FILTER (severity = 'high') AS high_faults,
       count(*) FILTER (severity = 'medium') AS medium_faults,
       count(*) FILTER (severity = 'low') AS low_faults,
       count(*) FILTER (is_resolved) AS resolved_faults,
       count(*) FILTER (NOT is_resolved) AS open_faults,
       avg(if(NOT is_resolved, 100, 0))::DECIMAL(28, 9)::DECIMAL(5, 2) AS open_rate_pct,
       avg(vehicle_age_years)::DECIMAL(28, 9)::DECIMAL(6, 1) AS avg_vehicle_age_years
FROM {{int_vehicle_faults}}
GROUP BY ALL
