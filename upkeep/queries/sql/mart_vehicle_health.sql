SELECT sensors.*,
       coalesce(COLUMNS('_faults$|_cost$|_hours$|_repairs$'), 0)
FROM {{telemetry_monthly}} AS sensors
LEFT JOIN {{fault_monthly}} USING (vehicle_id, period_month)
LEFT JOIN {{repair_monthly}} USING (vehicle_id, period_month)
