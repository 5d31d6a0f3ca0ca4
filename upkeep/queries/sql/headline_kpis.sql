SELECT count(*) AS total_faults,
       count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER (severity = 'critical') AS critical_faults,
       avg(if(severity = 'critical', 100, 0)) AS critical_share_pct,
       coalesce(avg(if(resolved, 100, 0)), 0) AS resolution_rate_pct,
       (SELECT if(count(*) = 0, 0, avg(mttr_hours)) FROM {{_selected_repairs}}) AS avg_mttr_hours,
       (SELECT sum(amount)::DECIMAL(18, 2) FROM {{parts_labor_split}}) AS total_repair_cost
FROM {{_selected_faults}}
