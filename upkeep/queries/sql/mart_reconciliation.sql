SELECT vehicle_id, period_month,
       if(layered.vehicle_id IS NULL, 'etl_only', 'different') AS status,
       etl.avg_battery_soh_pct AS etl_soh_pct, layered.avg_battery_soh_pct AS layered_soh_pct,
       etl.total_fault_count AS etl_faults, layered.total_faults AS layered_faults,
       etl.total_repair_cost AS etl_cost, layered.total_repair_cost AS layered_cost
FROM {{etl_vehicle_health}} AS etl
LEFT JOIN {{mart_vehicle_health}} AS layered USING (vehicle_id, period_month)
WHERE etl.vehicle_id IS NOT NULL
  AND etl.period_month IS NOT NULL
  AND (etl_soh_pct IS DISTINCT FROM layered_soh_pct
       OR etl_faults IS DISTINCT FROM layered_faults
       OR etl_cost IS DISTINCT FROM layered_cost)
