WITH sensors AS (
    SELECT vehicle_id, period_month,
           avg(battery_soh_pct)::DECIMAL(28, 9)::DECIMAL(5, 2) AS avg_battery_soh_pct,
           avg(battery_temp_c)::DECIMAL(28, 9)::DECIMAL(5, 1) AS avg_battery_temp_c,
           avg(motor_temp_c)::DECIMAL(28, 9)::DECIMAL(5, 1) AS avg_motor_temp_c
    FROM {{_telemetry}}
    GROUP BY ALL
)
SELECT sensors.*,
       count(DISTINCT fault_id) AS total_fault_count,
       coalesce(sum(cost), 0)::DECIMAL(18, 2) AS total_repair_cost
FROM sensors
LEFT JOIN {{_faults}} USING (vehicle_id, period_month)
LEFT JOIN {{_repairs}} USING (fault_id)
GROUP BY ALL
