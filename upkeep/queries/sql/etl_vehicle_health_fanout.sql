-- The row-by-row join itself, which repeats each repair for every snapshot of the month.
SELECT snapshot.vehicle_id, snapshot.period_month,
       avg(battery_soh_pct)::DECIMAL(28, 9)::DECIMAL(5, 2) AS avg_battery_soh_pct,
       avg(battery_temp_c)::DECIMAL(28, 9)::DECIMAL(5, 1) AS avg_battery_temp_c,
       avg(motor_temp_c)::DECIMAL(28, 9)::DECIMAL(5, 1) AS avg_motor_temp_c,
       count(DISTINCT fault_id) AS total_fault_count,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS total_repair_cost,
       count(DISTINCT telemetry_id) AS telemetry_rows
FROM {{_telemetry}} AS snapshot
LEFT JOIN {{_faults}} USING (vehicle_id, period_month)
LEFT JOIN {{_repairs}} USING (fault_id)
GROUP BY ALL
