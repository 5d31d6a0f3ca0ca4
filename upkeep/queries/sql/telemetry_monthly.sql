SELECT vehicle_id, period_month,
       avg(battery_soh_pct)::DECIMAL(28, 9)::DECIMAL(5, 2) AS avg_battery_soh_pct,
       min(battery_soh_pct) AS min_battery_soh_pct,
       avg(battery_temp_c)::DECIMAL(28, 9)::DECIMAL(5, 1) AS avg_battery_temp_c,
       avg(motor_temp_c)::DECIMAL(28, 9)::DECIMAL(5, 1) AS avg_motor_temp_c,
       avg(avg_regen_efficiency_pct)::DECIMAL(28, 9)::DECIMAL(5, 1) AS avg_regen_efficiency_pct,
       max(charge_cycles) AS max_charge_cycles,
       bool_or(ota_update_pending) AS has_pending_ota
FROM {{_valid_telemetry}}
GROUP BY ALL
